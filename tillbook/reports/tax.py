"""Reports on the chain's VAT, bag levy and third-party liabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import to_business_month, parse_business_date
from tillbook.functions.headers import TEST_PROFILE
from tillbook.functions.keys import TICKET_KEY, document_ticket_key
from tillbook.functions.lines import MANDATE_GOODS
from tillbook.functions.money import EXACT_TOTAL_TYPE, MONEY_TOTAL_TYPE, ratio, total
from tillbook.functions.records import alias_columns
from tillbook.functions.text import product_join_key
from tillbook.operators.context import with_store_profiles
from tillbook.operators.joins import union_tables
from tillbook.operators.lines import classify_lines
from tillbook.operators.skew import Groups, aggregate_with_skew_handling


def compute_monthly_vat_return(
    lines: DataFrame, stores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum tax base and VAT by month, kind of goods and rate, excluding bag levy and test stores."""
    is_sale = F.col("neto") >= 0

    def sum_if(condition: Column, amount_col: str) -> Column:
        return total(F.when(condition, F.col(amount_col)))

    return (
        _filter_vat_return_lines(lines, stores, rules)
        .groupBy(
            to_business_month(F.col("fecha")).alias("month"),
            F.coalesce("kind", F.lit("unclassified")).alias("kind"),
            "vat_excluded",
            "porcentaje",
        )
        .agg(
            F.count("*").alias("line_count"),
            sum_if(is_sale, "neto").alias("sales_base"),
            sum_if(is_sale, "iva").alias("sales_vat"),
            sum_if(~is_sale, "neto").alias("refund_base"),
            sum_if(~is_sale, "iva").alias("refund_vat"),
            total("iva").alias("vat_due"),
        )
    )


def vat_return_reconciliation(
    lines: DataFrame,
    stores: DataFrame,
    documents: DataFrame,
    rules: Rules = DEFAULT_RULES,
    ticket_groups: Groups | None = None,
) -> DataFrame:
    """Aggregate VAT return lines by month, store and XML document status (``standing``).

    A ticket is ``accepted`` if any of its documents is accepted, ``rejected`` if all are rejected,
    ``no_document`` if it has none, and ``pending`` otherwise. Pass the ``ticket_groups`` used to
    consolidate the lines to isolate hot keys, so they do not enlarge the tasks for other tickets.
    """
    status = F.col("estado")
    ticket_status = (
        F.when(F.bool_or(status == rules.accepted_status), "accepted")
        .when(F.bool_and(status.eqNullSafe(rules.rejected_status)), "rejected")
        .otherwise("pending")
    )
    document_statuses = documents.select(*alias_columns(document_ticket_key()), status)
    ticket_statuses = aggregate_with_skew_handling(
        document_statuses,
        TICKET_KEY,
        lambda df: df.groupBy(*TICKET_KEY).agg(ticket_status.alias("standing")),
    )
    vat_lines = _filter_vat_return_lines(lines, stores, rules)
    parts = (
        [part.rows for part in ticket_groups.parts(vat_lines, again=True)]
        if ticket_groups
        else [vat_lines]
    )
    aggs = F.count("*").alias("lines"), *(
        total(name).alias(name) for name in ("neto", "iva")
    )
    return (
        union_tables(
            df.groupBy(*TICKET_KEY)
            .agg(*aggs)
            .join(ticket_statuses, list(TICKET_KEY), "left")
            for df in parts
        )
        .fillna("no_document", "standing")
        .groupBy(
            to_business_month(F.col("fecha")).alias("month"), "almacen", "standing"
        )
        .agg(
            F.count("*").alias("tickets"),
            F.sum("lines").alias("line_count"),
            total("neto").alias("base"),
            total("iva").alias("vat"),
        )
    )


def _filter_vat_return_lines(
    lines: DataFrame, stores: DataFrame, rules: Rules
) -> DataFrame:
    """Return the classified lines for a VAT return, excluding bags and test stores."""
    enriched_lines = with_store_profiles(classify_lines(lines, rules), stores, rules)
    return enriched_lines.filter(
        ~F.col("is_bag") & ~F.array_contains("profiles", TEST_PROFILE)
    )


def build_bag_levy_report(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report the bag levy per store and month, and the amount not classified as mandate goods."""
    is_bag = F.col("is_bag")
    is_misclassified = is_bag & ~F.col("kind").eqNullSafe(MANDATE_GOODS)
    tickets = (
        classify_lines(lines, rules)
        .groupBy(*TICKET_KEY)
        .agg(
            F.bool_or(is_bag).alias("has_bag"),
            F.sum(F.when(is_bag, F.col("cantidad"))).alias("bags"),
            F.sum(F.when(is_bag, F.col("neto"))).alias("levy"),
            F.sum(F.when(is_misclassified, F.col("neto"))).alias("misclassified"),
        )
    )
    return tickets.groupBy(
        "almacen", to_business_month(F.col("fecha")).alias("month")
    ).agg(
        F.count("*").alias("tickets"),
        F.count_if("has_bag").alias("bag_tickets"),
        ratio(F.count_if("has_bag"), F.count("*")).alias("bag_share"),
        total("bags", EXACT_TOTAL_TYPE).alias("bags"),
        total("levy").alias("levy"),
        total("misclassified").alias("misclassified_levy"),
    )


def compute_mandate_settlement(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the amounts collected for third parties by product and day, with a running balance."""
    # Each window partition has one row per day, regardless of the product's sales volume.
    running_window = (
        Window.partitionBy("codigo")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        classify_lines(lines, rules)
        .filter((F.col("kind") == MANDATE_GOODS) & (F.col("codigo") != rules.bag_code))
        .groupBy("codigo", "fecha")
        .agg(
            F.count_distinct("almacen", "terminal", "trx").alias("tickets"),
            total("cantidad", EXACT_TOTAL_TYPE).alias("quantity"),
            total("neto").alias("base"),
            total("iva").alias("vat"),
        )
        .withColumn("collected", (F.col("base") + F.col("vat")).cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "balance", F.sum("collected").over(running_window).cast(MONEY_TOTAL_TYPE)
        )
    )


def get_most_frequent_rates(scans: DataFrame, *group_cols: Column) -> DataFrame:
    """Return each product's most frequently scanned ``rate``, overall or per ``group_cols``.

    Ties resolve to the lowest rate.
    """
    rate_counts = (
        scans.filter(F.col("codigo").isNotNull() & F.col("porcentaje").isNotNull())
        .groupBy(
            product_join_key(F.col("codigo")).alias("product"),
            *group_cols,
            "porcentaje"
        )
        .count()
    )
    return rate_counts.groupBy(*rate_counts.columns[:-2]).agg(
        F.max_by("porcentaje", F.struct("count", -F.col("porcentaje"))).alias("rate"),
        F.sum("count").alias("scans"),
        (F.sum("count") - F.max("count")).alias("stray_scans"),
    )


def build_product_rate_history(scans: DataFrame) -> DataFrame:
    """Group each product's consecutive sales days into periods with one most frequent VAT rate."""
    day = parse_business_date(F.col("fecha_pos"))
    # Each window partition has one row per day, regardless of the product's sales volume.
    product_window = Window.partitionBy("product").orderBy("day")
    rate_changed = ~F.col("rate").eqNullSafe(F.lag("rate").over(product_window))
    return (
        get_most_frequent_rates(scans, F.col("fecha_pos"))
        .withColumn("day", day)
        .filter(F.col("day").isNotNull())
        .withColumn("period", F.count_if(rate_changed).over(product_window))
        .groupBy("product", "period", "rate")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("scans").alias("scans"),
            F.sum("stray_scans").alias("stray_scans"),
        )
        .select("product", "first_day", "last_day", "rate", "scans", "stray_scans")
    )
