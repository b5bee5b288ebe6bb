"""Corrects issued invoices for late-arriving rows, loaded after the nightly run."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import timestamp_ntz_lit, is_late_arriving
from tillbook.functions.keys import TICKET_KEY, ticket_hash
from tillbook.functions.money import money
from tillbook.jobs.issue import INVOICES, revise_tickets
from tillbook.jobs.listings import publish_listing
from tillbook.operators.invoices import invoice_register
from tillbook.operators.joins import union_tables
from tillbook.operators.tickets import staged_tickets
from tillbook.sources.output import OutputFolder
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale

# Broadcast threshold for the prefilter. This many ticket hashes take 16 MB.
MAX_TICKETS_IN_SIEVE = 2_000_000


def exclude_late_rows(sales: PointOfSale) -> PointOfSale:
    """Filter out late-arriving rows to reproduce the input of the nightly runs."""
    return sales.narrowed(lambda df: df.filter(~is_late_arriving()))


def find_late_tickets(sales: PointOfSale, since: datetime | None = None) -> DataFrame:
    """Count ``late_rows`` per affected ticket, optionally only those loaded at or after ``since``.

    The result is materialized so that Spark has size statistics for it. If it is small, the feeds
    can then be filtered by it without a shuffle.
    """
    late_rows = union_tables(
        df.select(*TICKET_KEY, "fecha_carga") for df in sales.feeds
    ).filter(is_late_arriving())
    if since is not None:
        late_rows = late_rows.filter(F.col("fecha_carga") >= timestamp_ntz_lit(since))
    return staged(late_rows.groupBy(*TICKET_KEY).agg(F.count("*").alias("late_rows")))


def build_ticket_prefilter(tickets: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a broadcast semi-join filter for the tickets, or a no-op if there are too many.

    It matches on the key hash and can return false positives, so an exact join must follow.
    """
    if tickets.count() > MAX_TICKETS_IN_SIEVE:
        return lambda df: df
    hashes = F.broadcast(tickets.select(ticket_hash().alias("_wanted")))
    return lambda df: df.join(hashes, ticket_hash() == F.col("_wanted"), "left_semi")


def rebuild_tickets(
    sales: PointOfSale,
    output: OutputFolder,
    tickets: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reissue the given tickets from all their rows and return their invoice register."""
    # Assembly makes an extra pass to size the feeds, so stage them to avoid filtering twice.
    filtered_sales = (
        sales.narrowed(build_ticket_prefilter(tickets))
        .of_tickets(tickets)
        .narrowed(staged)
    )
    rebuilt = staged_tickets(filtered_sales, rules)
    with output.commit() as commit:
        revise_tickets(commit, rebuilt, rules)
    publish_listing(output, INVOICES)
    return invoice_register(rebuilt, rules)


def summarize_rebuild(
    late_tickets: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add before and after invoice counts and payable totals to a ``find_late_tickets`` result."""
    for suffix, register in (("before", before), ("after", after)):
        totals = register.groupBy(*TICKET_KEY).agg(
            F.count("*").alias(f"invoices_{suffix}"),
            money(F.sum("payable_amount")).alias(f"payable_{suffix}"),
        )
        late_tickets = late_tickets.join(totals, list(TICKET_KEY), "left").fillna(
            {f"invoices_{suffix}": 0}
        )
    return late_tickets
