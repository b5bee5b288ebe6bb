"""Pre-invoicing validation that finds tickets that will not yield exactly one complete invoice."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import faults
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.records import Record, alias_columns
from tillbook.functions.totals import sum_of_rows
from tillbook.operators.context import with_store_profiles
from tillbook.operators.joins import union_tables
from tillbook.operators.tenders import build_ticket_headers
from tillbook.operators.totals import (
    compute_class_totals,
    combine_totals,
    with_allowance_base,
)


def find_ticket_exceptions(
    lines: DataFrame,
    tenders: DataFrame,
    fiscal_numbers: DataFrame,
    stores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per ticket and failure reason, flagging reasons that withhold the ticket.

    Only sums and flags are aggregated per ticket, so tickets of any size can be validated.
    ``lines`` should hold all scanned lines, including those of fully voided tickets.
    """
    line_metrics = faults.line_metrics(_any_sold_line, sum_of_rows)
    tender_metrics = faults.tender_metrics(rules)
    metric_sources = [
        compute_class_totals(lines, *alias_columns(line_metrics)),
        build_ticket_headers(tenders, rules, *alias_columns(tender_metrics)).withColumn(
            "header", F.struct("cuotas")
        ),
        fiscal_numbers.select(*TICKET_KEY, F.struct("nro_terminal").alias("number")),
    ]
    ticket_metrics = {
        **faults.merge_partial_metrics([*line_metrics, *tender_metrics]),
        **faults.header_metrics(F.col("header")),
        **faults.fiscal_number_metrics(F.col("number")),
    }
    tickets = with_allowance_base(
        combine_totals(union_tables(metric_sources), *alias_columns(ticket_metrics))
    )
    return (
        with_store_profiles(tickets, stores, rules)
        .select(*TICKET_KEY, F.explode(faults.failure_reasons(F.col)).alias("reason"))
        .withColumn("withheld", faults.withholds(F.col("reason")))
    )


def _any_sold_line(condition: Callable[[Record], Column]) -> Column:
    return F.bool_or(~F.col("voided") & condition(F.col))
