"""Lands the three raw feeds with a common ticket key, partitioned by business date.

The data is laid out once for all downstream jobs. Each day's tickets are hashed into lots, and all
feeds are bucketed identically by day and lot, so invoices can be built without a shuffle. A day
has at most one file per lot, while different days spread across buckets. Each row group has a
Bloom filter on the ticket hash, so a single-ticket lookup reads one row group per feed.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import LOT_KEY, TICKET_KEY, TICKET_HASH, ticket_hash
from tillbook.functions.money import EXACT_TYPE
from tillbook.operators.joins import union_tables
from tillbook.operators.tickets import probe_tickets
from tillbook.sources.buckets import BucketedTable
from tillbook.sources.output import OutputFolder, Table
from tillbook.sources.partitions import BY_BUSINESS_DATE, BY_BUSINESS_MONTH
from tillbook.sources.schemas import FEEDS
from tillbook.sources.scratch import staged
from tillbook.sources.tables import (
    PointOfSale,
    check_schema,
    has_ticket_key,
    read_table,
    with_ticket_key,
)

_BLOOM_FILTER_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    f"parquet.enable.dictionary#{TICKET_HASH}": "false",
    f"parquet.bloom.filter.enabled#{TICKET_HASH}": "true",
    # Each candidate filter is half the previous size; the smallest that fits the tickets is kept.
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.bloom.filter.candidates.number#{TICKET_HASH}": "10",
}
LANDED_TABLES = {
    feed: BucketedTable(
        feed,
        BY_BUSINESS_DATE,
        spread_by=LOT_KEY,
        sort_by=TICKET_KEY,
        options=_BLOOM_FILTER_OPTIONS,
    )
    for feed in FEEDS
}
UNKEYED_TABLES = {feed: Table(f"unkeyed_{feed}", BY_BUSINESS_MONTH) for feed in FEEDS}
CONTROL_TOTAL_COLUMNS = {"pos_scans": "precio", "tenders": "valor"}
_NUM_BUCKETS_KEY = "landed.buckets"
# Above this many shuffle partitions per bucket, a shuffle outperforms a bucketed read.
_MAX_PARTITIONS_PER_BUCKET = 4


def land_feeds(
    spark: SparkSession,
    source_dir: str,
    output: OutputFolder,
    date: str | None = None,
    num_buckets: int | None = None,
) -> None:
    """Land all dates in the feeds, or only ``date``, overwriting existing data for those dates.

    Rows without a ticket key are quarantined. The first run fixes ``num_buckets``, which defaults
    to the shuffle partition count and determines how many tasks can build invoices in parallel.
    """
    for feed in FEEDS:
        check_schema(spark, source_dir, feed)
    date_filter = F.lit(True) if date is None else F.col("fecha_pos") == date
    raw_feeds = {
        feed: read_table(spark, source_dir, feed).filter(date_filter) for feed in FEEDS
    }
    keyed_feeds = {feed: with_ticket_key(df, feed) for feed, df in raw_feeds.items()}
    num_lots = probe_tickets(keyed_feeds.values())[1]
    layout_columns = {
        TICKET_HASH: ticket_hash(),
        "lot": F.pmod(ticket_hash(), F.lit(num_lots)),
    }
    # Overwrite each day in all three feeds to keep their lot assignments consistent.
    days = staged(
        union_tables(df.select("fecha_pos") for df in raw_feeds.values())
        .toDF("fecha")
        .distinct()
    )

    with output.commit() as commit:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        stored_buckets = commit.notes.setdefault(
            _NUM_BUCKETS_KEY, num_buckets or shuffle_partitions
        )
        if num_buckets not in (None, stored_buckets):
            raise ValueError(f"this folder was landed in {stored_buckets} buckets")
        for feed, df in raw_feeds.items():
            unkeyed = df.filter(~has_ticket_key(feed)).withColumn(
                "fecha", F.col("fecha_pos")
            )
            table = replace(LANDED_TABLES[feed], buckets=stored_buckets)
            commit.merge(
                table, keyed_feeds[feed].withColumns(layout_columns), replacing=days
            )
            commit.merge(UNKEYED_TABLES[feed], unkeyed, replacing=days)


def read_landed_feeds(
    output: OutputFolder, source_dir: str, date: str | Sequence[str] | None = None
) -> PointOfSale:
    """Read the landed feeds, along with the lookup tables in ``source_dir``.

    If one or more dates are given, only their partitions are listed and read.
    """
    spark, snapshot, partitions = output.spark, output.snapshot(), None
    if date is not None:
        dates = F.lit([date] if isinstance(date, str) else list(date)).cast(
            "array<string>"
        )
        days = spark.range(1).select(F.explode(dates).alias("fecha"))
        partitions = BY_BUSINESS_DATE.folders_of(days)
    num_buckets = snapshot.notes.get(_NUM_BUCKETS_KEY, 0)
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > num_buckets * _MAX_PARTITIONS_PER_BUCKET
    ):
        feeds = [snapshot.read(LANDED_TABLES[feed], partitions) for feed in FEEDS]
        return PointOfSale.read(spark, source_dir, feeds)
    feeds = [
        replace(LANDED_TABLES[feed], buckets=num_buckets).read(snapshot, partitions)
        for feed in FEEDS
    ]
    return replace(PointOfSale.read(spark, source_dir, feeds), buckets=num_buckets)


def control_totals(output: OutputFolder) -> DataFrame:
    """Total the stored rows, tickets and amounts by feed and date. Unkeyed rows get a null date."""
    snapshot = output.snapshot()
    dfs = []
    for feed in FEEDS:
        amount = (
            F.col(CONTROL_TOTAL_COLUMNS[feed])
            if feed in CONTROL_TOTAL_COLUMNS
            else F.lit(None)
        )
        columns = [F.lit(feed).alias("source"), amount.cast(EXACT_TYPE).alias("amount")]
        dfs.append(snapshot.read(LANDED_TABLES[feed]).select(*columns, *TICKET_KEY))
        dfs.append(snapshot.read(UNKEYED_TABLES[feed]).select(*columns))
    return (
        union_tables(dfs)
        .groupBy("source", "fecha")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("almacen", "terminal", "trx").alias("ticket_count"),
            F.sum("amount").alias("amount"),
        )
    )
