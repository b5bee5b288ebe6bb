"""Readers for source tables at ``<folder>/<name>.parquet``, each a file or a folder of files."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import (
    TICKET_KEY,
    TICKET_HASH,
    TicketSelection,
    ticket_hash,
    ticket_key,
)
from tillbook.functions.records import alias_columns
from tillbook.sources.schemas import FEEDS, SCHEMAS, TICKET_COLUMNS

LOOKUP_TABLES = ("products", "stores", "tender_types")
# Above these limits, an IN filter prunes too little data to justify collecting its values.
_MAX_DAYS_IN_FILTER = 4000
_MAX_TICKETS_IN_FILTER = 1000


class SchemaMismatch(ValueError):
    """A declared column is missing from a source table or has the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream needs a folder or a glob. The braces make this a glob, so single files work too.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Fail fast with ``SchemaMismatch``; a plain read would fill a missing column with nulls."""
    actual_types = dict(spark.read.parquet(f"{folder}/{name}.parquet").dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in read_table(spark, folder, name).dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def has_ticket_key(feed: str) -> Column:
    """Check that a raw feed row has a non-null date, store, till and transaction."""
    has_date, has_store, has_till, has_transaction = (
        F.col(name).isNotNull() for name in TICKET_COLUMNS[feed]
    )
    return has_date & has_store & has_till & has_transaction


def with_ticket_key(df: DataFrame, feed: str) -> DataFrame:
    """Prepend the ticket key columns to a feed, dropping rows with an incomplete key.

    A raw column whose name collides with a key column gets the suffix ``_pos``.
    """
    key_cols = ticket_key(*(F.col(name) for name in TICKET_COLUMNS[feed]))
    raw_cols = [
        F.col(name).alias(f"{name}_pos") if name in TICKET_KEY else name
        for name in df.columns
    ]
    return df.filter(has_ticket_key(feed)).select(*alias_columns(key_cols), *raw_cols)


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one of the three POS feeds and add the ticket key."""
    return with_ticket_key(read_table(spark, folder, feed), feed)


def read_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Read item scans and add the ticket key."""
    return read_feed(spark, folder, "pos_scans")


def read_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Read payment entries, whose amounts are signed, and add the ticket key."""
    return read_feed(spark, folder, "tenders")


def read_fiscal_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invoice numbers assigned to tickets and add the ticket key."""
    return read_feed(spark, folder, "fiscal_numbers")


@dataclass(frozen=True)
class PointOfSale:
    """The inputs for building invoices: three keyed feeds and three lookup tables.

    If set, ``buckets`` is the bucket count: feeds have a ``lot`` column and bucket by day and lot.
    """

    scans: DataFrame
    tenders: DataFrame
    fiscal_numbers: DataFrame
    products: DataFrame
    stores: DataFrame
    tender_types: DataFrame
    buckets: int | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, feeds: Sequence[DataFrame] = ()
    ) -> "PointOfSale":
        """Read all six source tables, or only the three lookup tables if ``feeds`` is provided.

        Raises ``SchemaMismatch`` if a table does not match its declared schema.
        """
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    partial(check_schema, spark, folder),
                    LOOKUP_TABLES if feeds else FEEDS + LOOKUP_TABLES,
                )
            )
        feeds = feeds or [read_feed(spark, folder, feed) for feed in FEEDS]
        return cls(*feeds, *(read_table(spark, folder, name) for name in LOOKUP_TABLES))

    @property
    def feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The scan, tender and fiscal number feeds."""
        return self.scans, self.tenders, self.fiscal_numbers

    def days(self) -> DataFrame:
        """Return the distinct business dates (``fecha``) across all feeds."""
        scan_dates, tender_dates, fiscal_dates = (
            feed.select("fecha") for feed in self.feeds
        )
        return scan_dates.union(tender_dates).union(fiscal_dates).distinct()

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "PointOfSale":
        """Return a copy with ``filter_fn`` applied to each feed."""
        scans, tenders, fiscal_numbers = (filter_fn(feed) for feed in self.feeds)
        return replace(
            self, scans=scans, tenders=tenders, fiscal_numbers=fiscal_numbers
        )

    def select(self, selection: TicketSelection) -> "PointOfSale":
        """Return a copy filtered to the tickets matching ``selection``."""
        condition = selection.condition()
        key_parts = selection.parts()
        hashes = (
            [ticket_hash(key_parts.get)] if len(key_parts) == len(TICKET_KEY) else None
        )
        return self._skipping_to(hashes).narrowed(lambda feed: feed.filter(condition))

    def of_tickets(self, tickets: DataFrame) -> "PointOfSale":
        """Return a copy filtered to the given tickets, reading only their business dates."""
        dates = collect_business_dates(tickets)
        hashes = None
        if TICKET_HASH in self.scans.columns:
            hashes = collect_distinct_values(
                tickets.select(ticket_hash()), _MAX_TICKETS_IN_FILTER
            )
        date_filter = F.lit(True) if dates is None else F.col("fecha").isin(dates)
        return self._skipping_to(hashes).narrowed(
            lambda feed: feed.filter(date_filter).join(
                tickets, list(TICKET_KEY), "left_semi"
            )
        )

    def _skipping_to(self, hashes: list | None) -> "PointOfSale":
        """Filter landed feeds by ticket hash so that Bloom filters can skip row groups."""
        if hashes is None or TICKET_HASH not in self.scans.columns:
            return self
        hash_filter = F.col(TICKET_HASH).isin(hashes)
        return self.narrowed(lambda feed: feed.filter(hash_filter))


def collect_business_dates(tickets: DataFrame) -> list[str] | None:
    """Collect the tickets' distinct dates, or return ``None`` if too many to filter on."""
    return collect_distinct_values(
        tickets.select("fecha").dropna(), _MAX_DAYS_IN_FILTER
    )


def collect_distinct_values(df: DataFrame, limit: int) -> list | None:
    """Collect a single-column DataFrame's distinct values, or return ``None`` if over ``limit``."""
    values = [value for (value,) in df.distinct().take(limit + 1)]
    return values if len(values) <= limit else None
