"""Streaming hourly totals of VAT and bag levy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import floor_to_minutes, add_minutes
from tillbook.functions.money import money, total
from tillbook.functions.records import is_true
from tillbook.sources.output import OutputFolder, Table
from tillbook.streaming.runner import start_appending

HOUR_KEY = ("hour_start", "almacen_pos", "porcentaje")
MAX_LOAD_DELAY_MINUTES = 24 * 60

HOURLY_VAT = Table("hourly_vat", key=HOUR_KEY)
QUARANTINED_SCANS = Table("scans_set_aside")


def is_quarantined() -> Column:
    """Return whether a raw scan lacks a timestamp or store, or exceeds the maximum load delay.

    Lateness is based on the row's load time rather than a watermark, so arrival order has no effect.
    """
    is_late = F.col("fecha_carga") > add_minutes(
        F.col("fecha_hora"), MAX_LOAD_DELAY_MINUTES
    )
    return F.isnull("fecha_hora") | F.isnull("almacen_pos") | is_true(is_late)


def compute_hourly_vat(scans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum the tax base, VAT and bag levy of raw scans by hour, store and rate. Supports streaming."""
    is_bag = F.col("codigo").eqNullSafe(rules.bag_code)
    net_amount = money(F.col("neto"))
    vat_amount = money(F.col("iva"))
    return (
        scans.filter(~is_quarantined())
        .withColumn("hour_start", floor_to_minutes(F.col("fecha_hora"), 60))
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("scans"),
            total(F.when(~is_bag, net_amount)).alias("base"),
            total(F.when(~is_bag, vat_amount)).alias("vat"),
            total(F.when(is_bag, net_amount)).alias("bag_levy"),
        )
    )


def start_hourly_vat(
    scans: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the ``hourly_vat`` table. State grows with the number of hours, not of scans."""
    return start_appending(
        HOURLY_VAT, compute_hourly_vat(scans, rules), output, every, "update"
    )


def start_scan_quarantine(
    scans: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Append the scans that ``compute_hourly_vat`` excludes to the quarantine table."""
    return start_appending(
        QUARANTINED_SCANS, scans.filter(is_quarantined()), output, every
    )
