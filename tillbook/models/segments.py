"""Segments customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import parse_business_date
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import EXACT_TOTAL_TYPE, total
from tillbook.operators.tenders import identified_tenders
from tillbook.sources.scratch import checkpoint

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "tickets", "spend")
_SCALING_EPSILON = 1e-12


def build_purchase_profiles(
    tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute days since last purchase, ticket count and spend for each identified customer."""
    dated_tenders = (
        identified_tenders(tenders, rules)
        .withColumn("day", parse_business_date(F.col("fecha")))
        .filter(F.col("day").isNotNull())
    )
    latest_day = dated_tenders.agg(F.max("day")).scalar()
    return (
        dated_tenders.groupBy("customer")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct(*TICKET_KEY).alias("tickets"),
            total("valor", EXACT_TOTAL_TYPE).alias("spend"),
        )
        .withColumn("recency_days", F.datediff(latest_day, "last_day"))
        .select("customer", *RFM_COLUMNS)
    )


def segment_customers(tenders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``build_purchase_profiles`` with a k-means ``segment``, numbered by ascending spend.

    The features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    profiles = checkpoint(build_purchase_profiles(tenders, rules))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    customer_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if customer_count == 0:
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev > _SCALING_EPSILON else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=NUM_SEGMENTS, seed=1, maxIter=20, tol=1e-2).fit(features_df)

    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
