"""Check that invoice numbers are unique, sequential and within their authorisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_business_date, parse_iso_date
from tillbook.functions.fiscal import invoice_id
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import zero_if_null, ratio
from tillbook.functions.records import matching_labels
from tillbook.functions.text import whole_number
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_lookup
from tillbook.operators.ordering import OrderedGroups
from tillbook.sources.scratch import checkpoint

AUTHORISATION_KEY = ("prefijo", "resolucion")
RECENT_DAYS = 14
# Gap detection is partitioned into blocks of 2^16 consecutive numbers.
_BLOCK_BITS = 16


def with_parsed_numbers(fiscal_numbers: DataFrame) -> DataFrame:
    """Add ``number``, ``range_start`` and ``range_end`` as integers, null if parsing fails."""
    source_cols = {
        "number": "consecutivo_fiscal",
        "range_start": "rango_ini",
        "range_end": "rango_fin",
    }
    return fiscal_numbers.withColumns(
        {name: whole_number(F.col(source_cols[name])) for name in source_cols}
    )


def get_assigned_numbers(fiscal_numbers: DataFrame) -> DataFrame:
    """Add ``invoice_id`` to the fiscal rows and drop those where it is null."""
    return fiscal_numbers.withColumn("invoice_id", invoice_id(F.col)).dropna(
        subset="invoice_id"
    )


def find_fiscal_number_gaps(fiscal_numbers: DataFrame) -> DataFrame:
    """Find the ranges of unused numbers between the used numbers of each authorisation.

    Each block of numbers is reduced independently to its consecutive runs (gaps and islands).
    Only those runs are then sorted across an authorisation.
    """
    number = F.col("number")
    used_numbers = (
        with_parsed_numbers(fiscal_numbers)
        .select(*AUTHORISATION_KEY, "number")
        .dropna()
        .distinct()
    )
    block_window = Window.partitionBy(*AUTHORISATION_KEY, "block").orderBy("number")
    runs = checkpoint(
        used_numbers.withColumn("block", F.shiftright(number, _BLOCK_BITS))
        .withColumn("run", number - F.row_number().over(block_window))
        .groupBy(*AUTHORISATION_KEY, "block", "run")
        .agg(F.min(number).alias("first"), F.max(number).alias("last"))
    )
    return (
        OrderedGroups.of(runs, AUTHORISATION_KEY, ["first"])
        .previous("before", "last")
        .rows()
        .select(
            *AUTHORISATION_KEY,
            (F.col("before.last") + 1).alias("gap_start"),
            (F.col("first") - 1).alias("gap_end"),
            (F.col("first") - F.col("before.last") - 1).alias("missing"),
        )
        .filter(F.col("missing") > 0)
    )


def find_duplicate_invoice_numbers(fiscal_numbers: DataFrame) -> DataFrame:
    """Find tickets that share an invoice number, ranked in order of assignment."""
    assignments = (
        get_assigned_numbers(fiscal_numbers)
        .groupBy("invoice_id", *TICKET_KEY)
        .agg(F.min("fecha_carga").alias("first_seen"))
    )
    duplicate_ids = (
        assignments.groupBy("invoice_id")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = checkpoint(
        join_lookup(assignments, duplicate_ids, ["invoice_id"], "inner").withColumn(
            "undated", F.col("first_seen").isNull()
        )
    )
    return (
        OrderedGroups.of(
            duplicates, ["invoice_id"], ["undated", "first_seen", *TICKET_KEY]
        )
        .numbered("position")
        .rows()
        .select(
            "invoice_id",
            *TICKET_KEY,
            "holders",
            "first_seen",
            F.col("position").cast("int"),
        )
    )


def find_authorisation_violations(fiscal_numbers: DataFrame) -> DataFrame:
    """Find numbers outside their authorised range or validity period, one row per reason.

    Numbers and dates that cannot be parsed are also reported.
    """

    def build_range_checks(
        value: Column, low: Column, high: Column, *reasons: str
    ) -> dict[str, Column]:
        is_parsed = value.isNotNull() & low.isNotNull() & high.isNotNull()
        return dict(
            zip(
                reasons,
                (~is_parsed, is_parsed & (value < low), is_parsed & (value > high)),
            )
        )

    date_cols = {
        "day": parse_business_date(F.col("fecha")),
        "valid_from": parse_iso_date(F.col("fecha_ini")),
        "valid_to": parse_iso_date(F.col("fecha_fin")),
    }
    number_cols = map(F.col, ("number", "range_start", "range_end"))
    violations = build_range_checks(
        *number_cols, "unreadable_number", "below_range", "above_range"
    )
    violations |= build_range_checks(
        *map(F.col, date_cols), "unreadable_date", "not_yet_valid", "expired"
    )
    reason = F.explode(matching_labels(violations)).alias("reason")
    return (
        with_parsed_numbers(fiscal_numbers)
        .withColumns(date_cols)
        .select(*TICKET_KEY, *AUTHORISATION_KEY, "consecutivo_fiscal", reason)
        .distinct()
    )


def compute_authorisation_usage(fiscal_numbers: DataFrame) -> DataFrame:
    """Compute each authorised range's usage and estimate the days left at the recent usage rate."""
    range_key = (*AUTHORISATION_KEY, "range_start", "range_end")
    used_numbers = (
        with_parsed_numbers(fiscal_numbers)
        .select(
            *range_key, "number", parse_business_date(F.col("fecha_pos")).alias("day")
        )
        .dropna()
        .filter(F.col("number").between(F.col("range_start"), F.col("range_end")))
    )
    latest_day = used_numbers.agg(F.max("day")).scalar()
    return (
        used_numbers.groupBy(*range_key, "number")
        .agg(F.max("day").alias("day"))
        .withColumn("is_recent", F.datediff(latest_day, "day") < RECENT_DAYS)
        .groupBy(*range_key)
        .agg(
            F.count("*").alias("used"),
            F.max("number").alias("highest"),
            (F.col("range_end") - F.max("number")).alias("remaining"),
            F.max("day").alias("last_day"),
            F.count_if("is_recent").alias("recent"),
        )
        .withColumn(
            "days_left", ratio(F.col("remaining") * float(RECENT_DAYS), F.col("recent"))
        )
    )


def find_number_conflict_groups(fiscal_numbers: DataFrame) -> DataFrame:
    """Group conflicting tickets into connected components linked by shared invoice numbers.

    Only tickets with multiple numbers add edges, from each number to the ticket's minimum. This
    keeps the graph small: a number shared by a million tickets adds no edges by itself.
    """
    assignments = get_assigned_numbers(fiscal_numbers).select(*TICKET_KEY, "invoice_id")
    tickets = checkpoint(
        assignments.groupBy(*TICKET_KEY).agg(
            F.min("invoice_id").alias("node"), F.max("invoice_id").alias("greatest")
        )
    )
    multi_number_tickets = tickets.filter(F.col("node") != F.col("greatest"))
    roots = connected_components(
        assignments.join(multi_number_tickets, list(TICKET_KEY)).select(
            "invoice_id", "node"
        )
    )

    members = tickets.join(roots, "node", "left").select(
        *TICKET_KEY, F.coalesce("root", "node").alias("group_id")
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).count()
    conflict_groups = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("group_tickets"))
        .join(non_root_counts, "group_id", "left")
        .withColumn("group_numbers", zero_if_null(F.col("count")) + 1)
        .filter((F.col("group_tickets") > 1) | (F.col("group_numbers") > 1))
    )
    return join_lookup(members, conflict_groups, ["group_id"], "inner").select(
        *TICKET_KEY, "group_id", "group_tickets", "group_numbers"
    )
