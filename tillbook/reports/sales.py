"""Sales, discount and payment reports by store and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import to_business_month
from tillbook.functions.headers import is_payment
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import EXACT_TOTAL_TYPE, money, ratio, total
from tillbook.functions.text import product_join_key
from tillbook.operators.joins import join_lookup
from tillbook.operators.lookups import with_authority_code

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales from month, store and family (level 3) to the grand total (level 0).

    A ticket may span families but has one store and month. The coarser levels count it under its
    first family only, so ticket counts can be summed at every level without double counting.
    """
    amount_cols = ("gross", "discount", "neto", "iva")
    sum_aggs = [
        F.sum("line_count").alias("line_count"),
        *(total(name).alias(name) for name in amount_cols),
    ]
    is_first_family = (
        F.row_number().over(Window.partitionBy(*TICKET_KEY).orderBy("family")) == 1
    )
    level = 3 - F.bit_count(F.grouping_id())
    return (
        lines.withColumn("line_count", F.lit(1))
        .groupBy(*TICKET_KEY, "family")
        .agg(*sum_aggs)
        .withColumn("is_first", is_first_family)
        .groupBy(to_business_month(F.col("fecha")).alias("month"), "almacen", "family")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if("is_first").alias("firsts"),
            *sum_aggs,
        )
        .rollup("month", "almacen", "family")
        .agg(
            level.alias("level"),
            F.when(level == 3, F.sum("tickets"))
            .otherwise(F.sum("firsts"))
            .alias("tickets"),
            *sum_aggs,
        )
        .select(
            "level", "month", "almacen", "family", "tickets", "line_count", *amount_cols
        )
    )


def find_top_discounted_products(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by total discount for each store and month."""
    discount_window = Window.partitionBy("almacen", "month").orderBy(
        F.desc("discount"), "product"
    )
    top_products = (
        lines.filter(F.col("codigo").isNotNull())
        .groupBy(
            "almacen",
            to_business_month(F.col("fecha")).alias("month"),
            product_join_key(F.col("codigo")).alias("product"),
        )
        .agg(total("discount").alias("discount"), total("gross").alias("gross"))
        .filter(F.col("discount") > 0)
        # Spark applies the top-N limit within each task before shuffling for the window.
        .withColumn("position", F.row_number().over(discount_window))
        .filter(F.col("position") <= top_n)
    )
    descriptions = products.groupBy(
        product_join_key(F.col("prd_code")).alias("product")
    ).agg(F.min("prd_desc").alias("description"))
    return join_lookup(top_products, descriptions, ["product"]).select(
        "almacen", "month", "position", "product", "description", "discount", "gross"
    )


def summarise_payment_means(
    tenders: DataFrame,
    tender_types: DataFrame,
    authority_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum payments by store, month and tax authority payment code, counting each tender once."""
    payments = tenders.filter(is_payment(F.col, rules))
    store_month_total = F.sum("amount").over(Window.partitionBy("almacen", "month"))
    return (
        with_authority_code(payments, tender_types, authority_codes, rules)
        .groupBy(
            "almacen",
            to_business_month(F.col("fecha")).alias("month"),
            "authority_code",
        )
        .agg(
            F.count("*").alias("tender_count"),
            F.count_distinct("fecha", "terminal", "trx").alias("tickets"),
            total("valor", EXACT_TOTAL_TYPE).alias("amount"),
        )
        .withColumn("share", ratio(F.col("amount"), store_month_total))
    )


def estimate_ticket_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate ticket value percentiles per store and chain-wide (rows with a null store)."""
    cents = ((total("neto") + total("iva")) * 100).try_cast("bigint")
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        lines.groupBy(*TICKET_KEY)
        .agg(cents.alias("cents"))
        .rollup("almacen")
        .agg(
            F.count("*").alias("tickets"),
            F.percentile_approx("cents", fractions, PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("almacen", "tickets", F.posexplode("quantiles").alias("index", "cents"))
        .select(
            "almacen",
            F.lit(list(PERCENTILES))[F.col("index")].alias("percentile"),
            "tickets",
            money(F.col("cents").cast("decimal(20,0)") / 100).alias("amount"),
        )
    )
