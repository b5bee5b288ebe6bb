"""Follows the three feeds from the tills: which tickets are complete, and their invoices."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.document import invoices_json
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import zero_if_null
from tillbook.operators.invoices import invoice_summaries
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.output import DOCUMENT_WRITE_OPTIONS, Commit, OutputFolder, Table
from tillbook.sources.partitions import BY_BUSINESS_DATE
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale, collect_distinct_values
from tillbook.streaming.runner import start, start_appending

# The feeds, in the order of PointOfSale.feeds.
_FEEDS = ("scan", "tender", "fiscal")
_LAST_DELIVERY = "received_rows.last_delivery"
_MAX_DELIVERIES_IN_FILTER = 1000
# No invoice is made from these raw columns once a row has its ticket key.
_UNUSED_COLUMNS = (
    "fecha_pos",
    "almacen_pos",
    "term",
    "trx_pos",
    "transaccion",
    "nro_transaccion",
    "fecha_carga",
)


def _sum_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*TICKET_KEY).agg(
        *(zero_if_null(F.sum(f"{feed}_rows")).alias(f"{feed}_rows") for feed in _FEEDS),
        *(F.min(f"first_{feed}").alias(f"first_{feed}") for feed in _FEEDS),
    )


TICKET_ARRIVALS = Table("ticket_arrivals", BY_BUSINESS_DATE, combine=_sum_arrivals)
RECEIVED_ROWS = Table("received_rows", BY_BUSINESS_DATE, sort_by=("feed",))
LIVE_INVOICES = Table(
    "live_invoices",
    BY_BUSINESS_DATE,
    key=TICKET_KEY,
    sort_by=TICKET_KEY,
    options=DOCUMENT_WRITE_OPTIONS,
)


def start_invoices(
    sales: PointOfSale,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep each ticket's latest invoice JSON, from sales whose three feeds are streams.

    A batch is added to the rows received so far, and its tickets are built anew from all their
    rows. A ticket that has lost its invoice is written with a count of 0.
    """

    def apply(batch: DataFrame, commit: Commit) -> None:
        rows = _append_and_read_affected_rows(batch, commit)
        scans, tenders, fiscal_numbers = (
            rows.filter(F.col("feed") == feed).select(*TICKET_KEY, f"{feed}.*")
            for feed in _FEEDS
        )
        so_far = replace(
            sales, scans=scans, tenders=tenders, fiscal_numbers=fiscal_numbers
        )
        tickets = assemble_tickets(so_far, rules, by_day=True)
        commit.append(LIVE_INVOICES, tickets, _invoice_columns(rules))

    def tagged(feed: str, rows: DataFrame) -> DataFrame:
        values = F.struct(*rows.drop(*TICKET_KEY, *_UNUSED_COLUMNS).columns)
        return rows.select(*TICKET_KEY, F.lit(feed).alias("feed"), values.alias(feed))

    return start(
        LIVE_INVOICES.name,
        union_tables(map(tagged, _FEEDS, sales.feeds)),
        output,
        apply,
        every,
    )


def read_live_invoices(output: OutputFolder) -> DataFrame:
    """One row per invoiced ticket: its key figures and ``json_texto``."""
    return output.read(LIVE_INVOICES).filter(F.col("invoice_count") > 0)


def _append_and_read_affected_rows(batch: DataFrame, commit: Commit) -> DataFrame:
    """Store a batch, and give its rows together with the earlier rows of its tickets.

    Of the days that it touches only the keys are searched. Whole rows are read just from the
    deliveries in which a key was found; Parquet's statistics skip the files of all others.
    """
    delivery = commit.notes[_LAST_DELIVERY] = commit.notes.get(_LAST_DELIVERY, 0) + 1
    commit.append(
        RECEIVED_ROWS, batch.withColumn("delivery", F.lit(delivery).cast("bigint"))
    )
    arrived = commit.added(RECEIVED_ROWS)
    if delivery == 1:
        return arrived

    touched = staged(arrived.select(*TICKET_KEY).distinct())
    days = commit.read(RECEIVED_ROWS, RECEIVED_ROWS.partitions_of(touched))
    earlier = join_lookup(
        days.filter(F.col("delivery") < delivery), touched, TICKET_KEY, "left_semi"
    )
    deliveries = collect_distinct_values(
        earlier.select("delivery"), _MAX_DELIVERIES_IN_FILTER
    )
    if deliveries is not None:
        earlier = earlier.filter(F.col("delivery").isin(deliveries))
    return arrived.unionByName(staged(earlier))


def _invoice_columns(rules: Rules) -> list[Column | str]:
    summaries = invoice_summaries(rules)
    return [
        *TICKET_KEY,
        F.size("invoices").cast("bigint").alias("invoice_count"),
        F.array_min(summaries["invoice_id"]).alias("invoice_id"),
        "line_count",
        F.array_max(summaries["payable_amount"]).alias("payable_amount"),
        invoices_json(rules).alias("json_texto"),
    ]


def start_ticket_readiness(
    scans: DataFrame,
    tenders: DataFrame,
    fiscal_numbers: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Count each ticket's rows in each feed, and note when the first of them arrived."""
    arrivals = union_tables(
        rows.select(*TICKET_KEY, F.lit(1), "fecha_carga").toDF(
            *TICKET_KEY, f"{feed}_rows", f"first_{feed}"
        )
        for feed, rows in zip(_FEEDS, (scans, tenders, fiscal_numbers))
    )
    return start_appending(TICKET_ARRIVALS, arrivals, output, every)


def read_ticket_readiness(output: OutputFolder) -> DataFrame:
    """Whether, and since when, each ticket has rows in all three feeds."""
    counts = [f"{feed}_rows" for feed in _FEEDS]
    firsts = [f"first_{feed}" for feed in _FEEDS]
    all_dated = F.forall(F.array(*firsts), lambda first: first.isNotNull())
    return output.read(TICKET_ARRIVALS).select(
        *TICKET_KEY,
        *counts,
        (F.least(*counts) > 0).alias("ready"),
        F.least(*firsts).alias("first_seen"),
        F.when(all_dated, F.greatest(*firsts)).alias("ready_at"),
    )
