"""Ranks each till's days by how anomalous they are for that till, for fraud review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import TICKET_KEY, TILL_DAY_KEY
from tillbook.functions.money import EXACT_TOTAL_TYPE, total
from tillbook.functions.records import to_struct
from tillbook.operators.joins import union_tables
from tillbook.operators.lines import group_scans_into_lines
from tillbook.reports.tills import TOLERANCE

# A discount of at least this percentage counts as a markdown rather than a regular promotion.
MARKDOWN_PERCENT = 40

# Maps each signal to its exposure, the count used as the denominator of its rate.
SIGNALS = {
    "voids": "lines",
    "markdowns": "lines",
    "refunds": "tickets",
    "mismatches": "tickets",
}


def compute_till_day_signals(scans: DataFrame, tenders: DataFrame) -> DataFrame:
    """Count voided lines, markdowns, refund tickets and tender mismatches per till and day."""
    is_sold = ~F.col("voided")
    discount = F.abs("descuento")
    is_markdown = (discount > 0) & (
        discount * 100 >= F.abs("precio") * MARKDOWN_PERCENT
    )
    lines = group_scans_into_lines(scans).select(
        *TICKET_KEY, "voided", "neto", "iva", "precio", "descuento"
    )
    sales_total = total(F.when(is_sold, F.col("neto"))) + total(
        F.when(is_sold, F.col("iva"))
    )
    tickets = (
        union_tables([lines, tenders.select(*TICKET_KEY, "valor")])
        .groupBy(*TICKET_KEY)
        .agg(
            F.count("voided").alias("lines"),
            F.count_if("voided").alias("voids"),
            F.count_if(is_sold & is_markdown).alias("markdowns"),
            (sales_total < 0).cast("int").alias("refunds"),
            (F.abs(total("valor", EXACT_TOTAL_TYPE) - sales_total) > TOLERANCE)
            .cast("int")
            .alias("mismatches"),
        )
    )
    return tickets.groupBy(*TILL_DAY_KEY).agg(
        F.count("*").alias("tickets"),
        *(F.sum(name).alias(name) for name in ("lines", *SIGNALS))
    )


def score_till_anomalies(scans: DataFrame, tenders: DataFrame) -> DataFrame:
    """Return ``compute_till_day_signals`` with ``score``, ``main_signal`` and ``position`` added.

    Each signal is compared with its expected count, estimated from the till's other days, using
    the Poisson log-likelihood ratio. This keeps a few events on a low-volume day from scoring
    highly. ``score`` is the sum of the four ratios, and a till's most anomalous day has position 1.
    """
    # Each window partition has only one row per day.
    till_window = Window.partitionBy("almacen", "terminal")

    def score_signal(signal: str, exposure_col: str) -> Column:
        observed = F.col(signal)
        exposure = F.col(exposure_col)
        base_rate = (F.sum(observed).over(till_window) - observed + 0.5) / (
            F.sum(exposure).over(till_window) - exposure + 1
        )
        expected = base_rate * exposure
        log_ratio = observed * F.log(F.try_divide(observed, expected)) - (
            observed - expected
        )
        value = F.when(observed > expected, log_ratio).otherwise(0.0)
        return to_struct({"value": value, "signal": F.lit(signal)})

    signal_scores = F.array(
        *(
            score_signal(signal, exposure_col)
            for signal, exposure_col in SIGNALS.items()
        )
    )
    return (
        compute_till_day_signals(scans, tenders)
        .withColumn("surprises", signal_scores)
        .withColumn(
            "score", F.aggregate("surprises.value", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn(
            "main_signal",
            F.when(F.col("score") > 0, F.array_max("surprises")["signal"]),
        )
        .withColumn(
            "position",
            F.row_number().over(till_window.orderBy(F.desc("score"), "fecha")),
        )
        .drop("surprises")
    )
