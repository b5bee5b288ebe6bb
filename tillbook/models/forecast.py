"""Forecasts daily demand for invoice numbers per store as recent level times weekly seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_business_date
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import zero_if_null
from tillbook.sources.scratch import checkpoint

DAYS_PER_WEEK = 7
HORIZON_DAYS = 2 * DAYS_PER_WEEK
LEVEL_DAYS = 4 * DAYS_PER_WEEK
SEASONALITY_DAYS = 8 * DAYS_PER_WEEK
# Weight of the chain-wide seasonality prior, as an equivalent number of a store's own tickets.
CHAIN_SEASONALITY_WEIGHT = 5000


def compute_daily_volumes(fiscal_numbers: DataFrame) -> DataFrame:
    """Count distinct tickets per store and valid calendar date, and checkpoint the result."""
    return checkpoint(
        fiscal_numbers.select(*TICKET_KEY)
        .distinct()
        .groupBy("almacen", parse_business_date(F.col("fecha")).alias("day"))
        .agg(F.count("*").alias("volume"))
        .filter(F.col("day").isNotNull())
    )


def forecast_volumes(volumes: DataFrame, hold_out_days: int = 0) -> DataFrame:
    """Forecast two weeks ahead from ``compute_daily_volumes``, minus its last ``hold_out_days``.

    ``baseline`` is the store's mean daily volume over the preceding four weeks.
    """
    cutoff = F.date_sub(volumes.agg(F.max("day")).scalar(), hold_out_days)
    history = volumes.withColumn("last_known", cutoff).filter(
        F.col("day") <= F.col("last_known")
    )

    age_days = F.datediff("last_known", "day")
    weekday_volumes = F.array(
        *(
            _sum_volume_if(
                (age_days < SEASONALITY_DAYS) & (F.weekday("day") == weekday)
            )
            for weekday in range(DAYS_PER_WEEK)
        )
    )
    horizon = F.sequence(
        F.date_add("last_known", 1), F.date_add("last_known", HORIZON_DAYS)
    )
    chain_share = _smoothed_weekday_share(
        "chain", prior=1 / DAYS_PER_WEEK, prior_weight=DAYS_PER_WEEK
    )
    store_share = _smoothed_weekday_share(
        "own", prior=chain_share, prior_weight=CHAIN_SEASONALITY_WEIGHT
    )
    return (
        history.groupBy("almacen", "last_known")
        .agg(
            (_sum_volume_if(age_days < LEVEL_DAYS) / LEVEL_DAYS).alias("baseline"),
            weekday_volumes.alias("own"),
        )
        .withColumn("chain", history.agg(weekday_volumes).scalar())
        .withColumn("day", F.explode(horizon))
        .select(
            "almacen",
            "day",
            "baseline",
            (F.col("baseline") * DAYS_PER_WEEK * store_share).alias("forecast"),
        )
    )


def backtest_forecast(volumes: DataFrame) -> DataFrame:
    """Forecast the last two weeks from earlier data and join the actual volumes."""
    return (
        forecast_volumes(volumes, hold_out_days=HORIZON_DAYS)
        .join(volumes, ["almacen", "day"], "left")
        .select(
            "almacen",
            "day",
            zero_if_null(F.col("volume")).alias("actual"),
            "baseline",
            "forecast",
        )
    )


def _sum_volume_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("volume")).otherwise(0))


def _smoothed_weekday_share(
    volumes_col: str, prior: Column | float, prior_weight: int
) -> Column:
    """Return the share of weekly tickets on the weekday of ``day``, smoothed towards a prior."""
    weekday_volumes = F.col(volumes_col)
    total_volume = sum(weekday_volumes[weekday] for weekday in range(DAYS_PER_WEEK))
    return (weekday_volumes[F.weekday("day")] + prior * prior_weight) / (
        total_volume + prior_weight
    )
