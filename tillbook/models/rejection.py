"""Scores a new XML invoice for the risk that the tax authority rejects it."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import timestamp_ntz_lit, seconds_between
from tillbook.functions.records import Fields, alias_columns
from tillbook.operators.changes import DOCUMENT_ID
from tillbook.operators.joins import union_tables
from tillbook.operators.payloads import with_xml_fields
from tillbook.sources.output import OutputFolder
from tillbook.sources.scratch import checkpoint

MODEL_NAME = "rejection_model"
NUM_HASHED_FEATURES = 1 << 13
# L2 regularisation strength, measured in documents; its effect shrinks as the training set grows.
PRIOR_STRENGTH = 3.0


def _categorical_features() -> Fields:
    """Build the categorical features available when a document first arrives."""

    def log_bucket(amount: Column, buckets_per_doubling: float) -> Column:
        return F.floor(F.log2(F.greatest(amount, F.lit(0)) + 1) * buckets_per_doubling)

    features = {
        "store": F.col("tienda_pos"),
        "time_of_day": F.floor(F.hour("txn_ts") / 3),
        "delay": log_bucket(seconds_between(F.col("fecha_pos"), F.col("txn_ts")), 0.25),
        "size": log_bucket(F.length("xml_texto"), 2),
        "lines": log_bucket(F.col("line_count"), 2),
        "readable": F.col("readable"),
        "has_customer": F.col("customer").isNotNull(),
        "total_sign": F.signum("total_amount"),
        "id_agrees": F.col("id_agrees"),
        "date_agrees": F.col("date_agrees"),
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit("none"))
        for name, value in features.items()
    }


def label_first_changes(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each document's first change, labelled ``rejected`` if it was ever rejected."""
    fields = ("txn_ts", "prefijo", "numero", "xml_texto", "fecha_pos", "tienda_pos")
    return changes.groupBy(DOCUMENT_ID).agg(
        F.bool_or(F.col("estado") == rules.rejected_status).alias("rejected"),
        *(F.min_by(name, "seq").alias(name) for name in fields),
    )


def _extract_features(documents: DataFrame) -> DataFrame:
    return with_xml_fields(documents).select(
        DOCUMENT_ID, "rejected", *alias_columns(_categorical_features())
    )


def train_rejection_model(
    changes: DataFrame,
    cutoff: datetime,
    output: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> PipelineModel:
    """Fit a logistic regression on the changes before the cutoff and save the model.

    Timestamps may go backwards, so a document is included only if its first change is before the
    cutoff. Otherwise the label of a document to be scored could leak into the training data.
    """
    is_before = F.col("txn_ts") < timestamp_ntz_lit(cutoff)
    masked_changes = changes.withColumn("estado", F.when(is_before, F.col("estado")))
    labelled = label_first_changes(masked_changes, rules).filter(is_before)
    # Laplace smoothing: one featureless example per class allows training on single-class data.
    pseudo_examples = changes.sparkSession.sql(
        "VALUES (false), (true) AS blanks(rejected)"
    )
    train_df = checkpoint(
        union_tables([_extract_features(labelled), pseudo_examples]).withColumn(
            "label", F.col("rejected").cast("double")
        )
    )
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / train_df.count(),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    with output.commit() as commit:
        commit.notes[MODEL_NAME] = commit.new_path(MODEL_NAME)
        model.save(output.path(commit.notes[MODEL_NAME]))
    return model


def load_rejection_model(output: OutputFolder) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(output.path(output.snapshot().notes[MODEL_NAME]))


def score_new_documents(
    changes: DataFrame,
    since: datetime,
    model: PipelineModel,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict ``risk`` from the first change of each document first seen at or after ``since``."""
    new_documents = label_first_changes(changes, rules).filter(
        F.col("txn_ts") >= timestamp_ntz_lit(since)
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_extract_features(new_documents)).select(
        DOCUMENT_ID, "rejected", risk.alias("risk")
    )
