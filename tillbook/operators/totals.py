"""Compute ticket totals as flat tables, pre-aggregating amounts before collecting them by ticket."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import totals
from tillbook.functions.headers import HEADER_KEY
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.lines import MANDATE_CLASS, goods_class
from tillbook.functions.records import alias_columns
from tillbook.functions.styles import TEXT_STYLE
from tillbook.functions.totals import GOODS_AMOUNTS, sum_of_rows
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.skew import has_hot_key
from tillbook.operators.tenders import (
    compute_max_allowances,
    max_allowance_aggs,
    build_ticket_headers,
)
from tillbook.sources.scratch import staged


def compute_class_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals and any ``extra_aggs`` per ticket and ``goods_class``."""
    amounts = totals.goods_totals(totals.goods_sums(sum_of_rows).get)
    return lines.groupBy(*TICKET_KEY, goods_class(F.col).alias("goods_class")).agg(
        F.count("*").alias("line_count"), *alias_columns(amounts), *extra_aggs
    )


def compute_own_totals(lines: DataFrame) -> DataFrame:
    """Compute totals of the store's own goods per ticket and ``own_class``."""
    own_totals = compute_class_totals(lines).filter(
        F.col("goods_class") != MANDATE_CLASS
    )
    return own_totals.withColumnRenamed("goods_class", "own_class")


def mandate_totals(lines: DataFrame) -> DataFrame:
    """Compute totals of mandate goods (sold for third parties) for tickets that have any."""
    return (
        compute_class_totals(lines)
        .filter(F.col("goods_class") == MANDATE_CLASS)
        .drop("goods_class")
    )


def fill_mandate_totals(class_totals: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return mandate totals for every ticket in ``class_totals`` or ``tickets``.

    Tickets without mandate goods default to zero amounts and a ``line_count`` of 1.
    """
    is_mandate = F.col("goods_class") == MANDATE_CLASS

    def mandate_or_default(name: str, default: int) -> Column:
        value = F.max(F.when(is_mandate, F.col(name)))
        return F.when(F.bool_or(is_mandate), value).otherwise(default).alias(name)

    by_ticket = union_tables([class_totals, tickets.select(*TICKET_KEY)]).groupBy(
        *TICKET_KEY
    )
    return by_ticket.agg(
        mandate_or_default("line_count", 1),
        *(mandate_or_default(n, 0) for n in GOODS_AMOUNTS),
    )


def combine_totals(class_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``class_totals`` into ``own`` and ``mandate`` per ticket, with any ``extra_aggs``.

    ``own`` is an array sorted by class. It stays small because a class code is a single character.
    """
    class_code = F.col("goods_class")
    own = F.when(
        class_code != MANDATE_CLASS,
        F.struct(class_code.alias("own_class"), *GOODS_AMOUNTS),
    )
    mandate = F.when(class_code == MANDATE_CLASS, F.struct(*GOODS_AMOUNTS))
    return class_totals.groupBy(*TICKET_KEY).agg(
        F.sort_array(F.collect_list(own)).alias("own"),
        totals.goods_totals_or_zeros(F.max(mandate)).alias("mandate"),
        *extra_aggs,
    )


def with_allowance_base(ticket_totals: DataFrame) -> DataFrame:
    """Add ``allowance_base``, which is null for a ticket without own goods."""
    first_own_class = F.get("own", 0)
    base = totals.allowance_base(first_own_class.getField, F.col("mandate").getField)
    return ticket_totals.withColumn("allowance_base", base)


def allowances_if_own_goods() -> Column:
    """Return a ticket's ``allowance_pair``, or null if it has no own goods."""
    allowances = totals.allowance_pair(
        F.col("expense"), F.col("change"), F.col("allowance_base")
    )
    return F.when(F.size("own") > 0, allowances)


def with_allowances(
    ticket_totals: DataFrame, tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``allowances`` array to the output of ``combine_totals``."""
    return (
        with_allowance_base(ticket_totals)
        .join(compute_max_allowances(tenders, rules), list(TICKET_KEY), "left")
        .withColumn("allowances", allowances_if_own_goods())
    )


def document_allowances(
    lines: DataFrame, tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return two rows per ticket with own goods: the expense discount and the change adjustment."""
    ticket_totals = with_allowances(
        combine_totals(compute_class_totals(lines)), tenders, rules
    )
    return ticket_totals.select(*TICKET_KEY, F.inline("allowances"))


def build_headers_with_allowances(
    tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ticket headers, each with the maximum allowances across its whole ticket."""
    allowance_aggs = max_allowance_aggs(rules)
    if has_hot_key(tenders, TICKET_KEY):
        headers = staged(
            build_ticket_headers(tenders, rules, *alias_columns(allowance_aggs))
        )
        max_allowances = headers.groupBy(*TICKET_KEY).agg(
            *(F.max(name).alias(name) for name in allowance_aggs)
        )
        return join_lookup(headers.drop(*allowance_aggs), max_allowances, TICKET_KEY)
    headers = build_ticket_headers(
        tenders.repartition(*TICKET_KEY), rules, *alias_columns(allowance_aggs)
    )
    ticket_window = Window.partitionBy(*TICKET_KEY)
    return headers.withColumns(
        {name: F.max(name).over(ticket_window) for name in allowance_aggs}
    )


def with_legal_totals(headers: DataFrame, ticket_totals: DataFrame) -> DataFrame:
    """Join headers to ticket totals and compute the legal totals per header and own-goods class.

    The inputs come from ``build_headers_with_allowances`` and ``combine_totals``.
    """
    own = F.col("own")
    return (
        join_lookup(headers, with_allowance_base(ticket_totals), TICKET_KEY)
        .withColumn("allowances", allowances_if_own_goods())
        .withColumn("own", F.explode_outer(own))
        .withColumns(
            {
                "own_class": own["own_class"],
                **totals.legal_totals(F.col, own.getField, F.col("mandate").getField),
                "allowance_total": totals.allowance_total(F.col("allowances")),
            }
        )
    )


def compute_monetary_totals(
    lines: DataFrame, tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the legal monetary totals, one row per ticket header and own-goods class."""
    ticket_totals = combine_totals(compute_class_totals(lines))
    return with_legal_totals(
        build_headers_with_allowances(tenders, rules), ticket_totals
    ).select(
        *TICKET_KEY,
        *HEADER_KEY,
        "own_class",
        "tax_amount",
        "line_extension",
        "tax_exclusive",
        "tax_inclusive",
        "payable_amount",
        "allowance_total",
    )


def compute_rate_totals(lines: DataFrame) -> DataFrame:
    """Sum the taxable base and tax per ticket and VAT rate, including unclassified lines."""
    return lines.groupBy(*TICKET_KEY, "porcentaje").agg(
        *alias_columns(totals.rate_totals(sum_of_rows))
    )


def compute_tax_by_rate(lines: DataFrame) -> DataFrame:
    """Return the output of ``compute_rate_totals`` with the tax summary labels added."""
    summary_fields = totals.format_tax_summary_entry(F.col, TEXT_STYLE)
    labels = ("tax_percent", "tax_scheme_id", "tax_scheme_name")
    return compute_rate_totals(lines).withColumns(
        {name: summary_fields[name] for name in labels}
    )


def count_printed_lines(lines: DataFrame) -> DataFrame:
    """Count each ticket's printed lines, which are those with a non-null ``kind``."""
    return lines.groupBy(*TICKET_KEY).agg(F.count("kind").alias("line_count"))
