"""Build ticket headers and payment entries from tenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import headers
from tillbook.functions.dates import format_iso_date
from tillbook.functions.headers import HEADER_KEY
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import exact
from tillbook.functions.records import Fields, alias_columns

PAYMENT_KEY = ("payment_code", "payment_name")


def with_customer(tenders: DataFrame) -> DataFrame:
    """Add ``customer``, the customer number with padding removed."""
    return tenders.withColumn("customer", headers.customer_number(F.col))


def identified_tenders(tenders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``customer`` and keep only tenders with an identified customer."""
    return with_customer(tenders).filter(
        headers.is_identified_customer(F.col("customer"), rules)
    )


def with_header_key(tenders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``customer`` and ``issue_time``, the keys that group tenders into headers."""
    return with_customer(tenders).withColumn(
        "issue_time", headers.issue_time(F.col, rules)
    )


def classify_tenders(tenders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``kind``: expense, change or payment, or null if the tender has no payment code."""
    kind = (
        F.when(headers.is_expense(F.col, rules), "expense")
        .when(headers.is_change(F.col, rules), "change")
        .when(F.col("medio_pago").isNotNull(), "payment")
    )
    return tenders.withColumn("kind", kind)


def build_ticket_headers(
    tenders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *extra_aggs: Column,
    also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate tenders to one row per ticket, issue time and customer, with any ``extra_aggs``.

    ``also_by`` lists extra grouping columns, which must be functionally dependent on the ticket key.
    """
    return (
        with_header_key(tenders, rules)
        .groupBy(*TICKET_KEY, *HEADER_KEY, *also_by)
        .agg(
            format_iso_date(F.col("fecha")).alias("issue_date"),
            headers.transaction_id(F.col).alias("transaction_id"),
            *alias_columns(headers.header_amounts(rules)),
            F.max("cuotas").alias("cuotas"),
            *extra_aggs,
        )
    )


def select_payment_names(tender_types: DataFrame) -> DataFrame:
    """Select each tender type's code and description as the ``PAYMENT_KEY`` columns."""
    return tender_types.select("tipovariedad", "descripcion").toDF(*PAYMENT_KEY)


def join_tender_types(tenders: DataFrame, tender_types: DataFrame) -> DataFrame:
    """Join each tender to every tender type with its code, dropping unmatched tenders."""
    keyed_tenders = tenders.withColumnRenamed("medio_pago", "payment_code")
    return keyed_tenders.join(select_payment_names(tender_types), "payment_code")


def compute_tender_totals(
    tenders: DataFrame, tender_types: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the amount paid per ticket and payment method."""
    return (
        join_tender_types(
            tenders.filter(headers.is_payment(F.col, rules)), tender_types
        )
        .groupBy(*TICKET_KEY, *PAYMENT_KEY)
        .agg(exact(F.sum("valor")).alias("amount"))
    )


def with_payment_number(totals: DataFrame) -> DataFrame:
    """Add ``payment_no`` per ticket. The window size is bounded by the number of tender types."""
    payment_window = Window.partitionBy(*TICKET_KEY).orderBy(*PAYMENT_KEY)
    return totals.withColumn("payment_no", F.row_number().over(payment_window))


def payment_entries(
    tenders: DataFrame, tender_types: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each ticket's numbered payment entries, using the sale date as the due date."""
    return with_payment_number(
        compute_tender_totals(tenders, tender_types, rules)
    ).select(
        *TICKET_KEY,
        "payment_no",
        *PAYMENT_KEY,
        "amount",
        format_iso_date(F.col("fecha")).alias("due_date"),
    )


def max_allowance_aggs(rules: Rules = DEFAULT_RULES) -> Fields:
    """Return aggregates for the maximum single ``expense`` and ``change`` tender amounts."""
    return {
        "expense": F.max(F.when(headers.is_expense(F.col, rules), F.col("valor"))),
        "change": F.max(F.when(headers.is_change(F.col, rules), F.col("valor"))),
    }


def compute_max_allowances(
    tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``max_allowance_aggs`` for each ticket that has an allowance tender."""
    allowance_tenders = tenders.filter(
        F.col("medio_pago").isin(*rules.allowance_tenders)
    )
    return allowance_tenders.groupBy(*TICKET_KEY).agg(
        *alias_columns(max_allowance_aggs(rules))
    )
