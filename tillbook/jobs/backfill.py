"""Backfills invoices in batches, so that an interruption loses only the current batch."""

from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.arrays import array_sum
from tillbook.functions.dates import is_calendar_date
from tillbook.functions.money import total
from tillbook.jobs.issue import INVOICES, replace_tickets
from tillbook.jobs.listings import publish_listing
from tillbook.operators.invoices import invoice_summaries, is_invoiced
from tillbook.operators.tickets import staged_tickets
from tillbook.sources.output import OutputFolder, Table
from tillbook.sources.scratch import staged
from tillbook.sources.tables import PointOfSale

COMPLETED_DAYS = Table("finished_days")
DAYS_PER_BATCH = 31


def backfill_invoices(
    sales: PointOfSale,
    output: OutputFolder,
    start_date: str | None = None,
    end_date: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Issue invoices for pending days in the inclusive date range and return all completed days.

    Each batch's invoices and ``COMPLETED_DAYS`` rows are published in a single commit.
    """
    pending_days = staged(_get_pending_days(sales, output, start_date, end_date))
    date_col = F.col("fecha")
    dates = sorted(
        row.fecha for row in pending_days.filter(is_calendar_date(date_col)).collect()
    )
    for offset in range(0, len(dates), days_per_batch):
        in_batch = date_col.isin(dates[offset : offset + days_per_batch])
        _issue_invoice_batch(
            sales.narrowed(methodcaller("where", in_batch)), output, rules
        )

    # The number of malformed dates is unbounded, so process them as one batch without collecting.
    malformed_days = pending_days.filter(~is_calendar_date(date_col))
    if not malformed_days.isEmpty() or not output.snapshot().has(COMPLETED_DAYS):
        malformed_date_sales = sales.narrowed(
            lambda df: df.join(malformed_days, "fecha", "left_semi")
        )
        _issue_invoice_batch(malformed_date_sales, output, rules)
    publish_listing(output, INVOICES)
    return output.read(COMPLETED_DAYS)


def _get_pending_days(
    sales: PointOfSale,
    output: OutputFolder,
    start_date: str | None,
    end_date: str | None,
) -> DataFrame:
    days = sales.days()
    if start_date is not None:
        days = days.filter(F.col("fecha") >= start_date)
    if end_date is not None:
        days = days.filter(F.col("fecha") <= end_date)
    if output.snapshot().has(COMPLETED_DAYS):
        days = days.join(output.read(COMPLETED_DAYS), "fecha", "left_anti")
    return days


def _issue_invoice_batch(
    sales: PointOfSale, output: OutputFolder, rules: Rules
) -> None:
    tickets = staged_tickets(sales, rules)
    totals = staged(_compute_daily_totals(tickets, rules))
    with output.commit() as commit:
        replace_tickets(commit, tickets, totals.select("fecha"), rules)
        commit.append(COMPLETED_DAYS, totals)


def _compute_daily_totals(tickets: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate ticket counts by outcome, the invoice count and the payable total per day."""
    payable = array_sum(
        invoice_summaries(rules), lambda invoice: invoice("payable_amount")
    )
    return tickets.groupBy("fecha").agg(
        F.count("*").alias("tickets"),
        F.count_if(is_invoiced()).alias("invoiced"),
        F.count_if("withheld").alias("withheld"),
        F.count_if(~is_invoiced() & ~F.col("withheld")).alias("incomplete"),
        F.sum(F.size("invoices")).alias("invoices"),
        total(payable).alias("payable_total"),
    )
