"""Predicts a product's VAT rate from the words in its description using naive Bayes.

The model is a table of counts. Subtracting a product's own contribution gives exactly the model
trained on all other products, so one pass yields a leave-one-out prediction for every product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null
from tillbook.functions.records import is_true
from tillbook.functions.text import product_join_key
from tillbook.operators.joins import join_lookup
from tillbook.reports.tax import get_most_frequent_rates
from tillbook.sources.scratch import checkpoint

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudo-count added to every word, split across rates according to the prior, so that rare words
# have little influence.
SMOOTHING = 10.0

_PRODUCT_KEY = ("product", "charged_rate")
# Avoids log(0) for a rate that no other product has.
_EPSILON = 1e-9


def predict_vat_rate(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each catalogue product's charged and predicted rates, flagging mismatches."""
    # Each window partition has only one row per VAT rate.
    product_window = Window.partitionBy(*_PRODUCT_KEY)
    odds = F.exp(F.col("score") - F.max("score").over(product_window))
    return (
        _scores(checkpoint(_tokenize_products(products, scans)))
        .withColumn("odds", odds)
        .groupBy(*_PRODUCT_KEY)
        .agg(
            F.max_by("rate", F.struct("score", -F.col("rate"))).alias("predicted_rate"),
            zero_if_null(1 / F.sum("odds")).alias("confidence"),
        )
        .withColumn(
            "suspect", is_true(F.col("charged_rate") != F.col("predicted_rate"))
        )
    )


def _tokenize_products(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per product and distinct ``word`` (null if none), with the charged rate."""
    words = F.regexp_extract_all(F.upper("prd_desc"), F.lit(WORD_PATTERN), F.lit(0))
    charged_rates = get_most_frequent_rates(scans).select(
        "product", F.col("rate").alias("charged_rate")
    )
    return (
        products.filter(F.col("prd_code").isNotNull())
        .select(product_join_key(F.col("prd_code")), F.explode_outer(words))
        .toDF("product", "word")
        .distinct()
        .join(charged_rates, "product", "left")
    )


def _scores(words: DataFrame) -> DataFrame:
    """Compute each product's log-likelihood for each rate, up to a per-product constant."""
    products = words.select(*_PRODUCT_KEY).distinct()
    rate_counts_df = _count_by_rate(products).agg(
        F.map_from_entries(F.collect_list(F.struct("rate", "count")))
    )
    rate_counts = rate_counts_df.scalar()
    labelled_count = products.agg(F.count("charged_rate")).scalar()

    training_count = labelled_count - F.col("charged_rate").isNotNull().cast("int")
    prior = (_leave_one_out_count(rate_counts[F.col("rate")]) + _EPSILON) / (
        training_count + _EPSILON
    )
    prior_terms = (
        products.withColumn("rates", F.map_keys(rate_counts))
        .withColumn("rate", F.explode_outer("rates"))
        .select(*_PRODUCT_KEY, "rate", F.log(prior).alias("term"))
    )
    word_terms = join_lookup(
        words, _count_by_rate(words, "word"), ["word"], "inner"
    ).select(
        *_PRODUCT_KEY,
        "rate",
        F.log1p(_leave_one_out_count(F.col("count")) / (SMOOTHING * prior))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.sum("term"), 9)
    return (
        prior_terms.union(word_terms)
        .groupBy(*_PRODUCT_KEY, "rate")
        .agg(score.alias("score"))
    )


def _count_by_rate(df: DataFrame, *group_cols: str) -> DataFrame:
    labelled = df.filter(F.col("charged_rate").isNotNull())
    return labelled.groupBy(*group_cols, F.col("charged_rate").alias("rate")).count()


def _leave_one_out_count(count: Column) -> Column:
    """Exclude the current product from a count of the products charged at ``rate``."""
    return count - F.col("rate").eqNullSafe(F.col("charged_rate")).cast("int")
