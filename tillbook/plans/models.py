"""Plans for prediction, forecasting, segmentation, basket analysis and anomaly detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.models import anomalies, baskets, forecast, rejection, segments, vat_rate
from tillbook.plans.common import (
    open_output,
    read_changes,
    read_partitioned_scans,
    read_consolidated_lines,
    read_tables,
)
from tillbook.sources.tables import read_fiscal_numbers, read_tenders

TRAINING_CUT_OFF = datetime(2023, 2, 1)


def predict_vat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's VAT rate from its description and return it with the charged rate."""
    return vat_rate.predict_vat_rate(
        *read_tables(spark, folder, "products", "pos_scans")
    )


def predict_document_rejection(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: datetime = TRAINING_CUT_OFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train and save a rejection model on changes before ``cut_off``, then score new documents."""
    changes = read_changes(spark, folder)
    model = rejection.train_rejection_model(
        changes, cut_off, open_output(spark, output), rules
    )
    return rejection.score_new_documents(changes, cut_off, model, rules)


def score_document_rejection(
    spark: SparkSession,
    folder: str,
    output: str,
    since: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score documents from ``since`` onwards with the rejection model saved in ``output``."""
    model = rejection.load_rejection_model(open_output(spark, output))
    return rejection.score_new_documents(
        read_changes(spark, folder), since, model, rules
    )


def forecast_invoice_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each store's forecast of invoice number usage over the last two weeks."""
    return forecast.backtest_forecast(
        forecast.compute_daily_volumes(read_fiscal_numbers(spark, folder))
    )


def upcoming_invoice_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each store's invoice number usage for the next two weeks."""
    return forecast.forecast_volumes(
        forecast.compute_daily_volumes(read_fiscal_numbers(spark, folder))
    )


def customer_segments(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group identified customers into five segments by recency, frequency and spend (RFM)."""
    return segments.segment_customers(read_tenders(spark, folder), rules)


def frequent_baskets(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find frequent itemsets of products that appear on the same ticket."""
    return baskets.find_frequent_itemsets(read_consolidated_lines(spark, folder), rules)


def till_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each till's days by anomalies in voids, markdowns, refunds and tender differences."""
    scans = read_partitioned_scans(spark, folder)
    return anomalies.score_till_anomalies(scans, read_tenders(spark, folder))
