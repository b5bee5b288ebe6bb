"""Storage for the XML invoice table, its audit log and its notification feed.

All three are shared by writes from the change feed, submissions and the backlog. Each source
numbers its writes independently, so audit log and feed rows also record their ``origin``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.money import zero_if_null
from tillbook.jobs.inbox import highest_id
from tillbook.operators import changes
from tillbook.operators.changes import DELETE, DOCUMENT_FIELDS, DOCUMENT_ID
from tillbook.operators.joins import union_tables
from tillbook.sources.files import Folder
from tillbook.sources.output import Commit, OutputFolder, Snapshot, Table
from tillbook.sources.partitions import partition_by_block
from tillbook.sources.schemas import SCHEMAS

CHANGE_FEED = "change_feed"
SUBMISSION = "submission"
BACKLOG = "backlog"
_MAX_ID_KEY = "xml_documents.highest_id"


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return changes.latest_changes(versions, F.struct("seq", "revision"))


# In each version, seq identifies the document's latest change and revision counts other writes
# since then. Deletes are kept as tombstones so a late-arriving older change cannot undo them.
XML_DOCUMENTS = Table(
    "xml_documents", partition_by_block(DOCUMENT_ID), combine=_get_latest_versions
)
DOCUMENT_FEED = Table("document_feed", partition_by_block("txn_id"))
# The audit log has two parts: entries committed together with a table write, and the file sink
# directory of the change stream.
AUDIT_LOG = Table("audit_log", partition_by_block("seq"), sort_by=("seq",))
STREAMING_AUDIT_LOG = "audit_log_stream"


def to_document_versions(change_feed: DataFrame) -> DataFrame:
    """Convert change feed rows to the ``XML_DOCUMENTS`` schema. Supports streaming DataFrames."""
    return change_feed.select(
        DOCUMENT_ID, "seq", F.lit(0).alias("revision"), "op", *DOCUMENT_FIELDS
    )


def read_documents(snapshot: Snapshot) -> DataFrame:
    """Read the current, non-deleted documents with their thirteen columns."""
    return changes.drop_deleted(snapshot.read(XML_DOCUMENTS))


def read_audit_log(output: OutputFolder) -> DataFrame:
    """Read the full audit log, including the ``origin`` of each entry."""
    spark, snapshot = output.spark, output.snapshot()
    streaming_log = changes.build_audit_log(
        spark.createDataFrame([], SCHEMAS["document_changes"])
    )
    if Folder(spark, output.path(STREAMING_AUDIT_LOG)).exists("_spark_metadata"):
        streaming_log = spark.read.schema(streaming_log.schema).parquet(
            output.path(STREAMING_AUDIT_LOG)
        )
    audit_log = streaming_log.withColumn("origin", F.lit(CHANGE_FEED))
    return (
        audit_log.unionByName(snapshot.read(AUDIT_LOG))
        if snapshot.has(AUDIT_LOG)
        else audit_log
    )


def initialize_store(commit: Commit, history: DataFrame) -> int:
    """Bootstrap the table from the change feed if missing, and return the highest id ever used."""
    if not commit.has(XML_DOCUMENTS):
        commit.append(XML_DOCUMENTS, to_document_versions(history))
    max_history_id = highest_id(history)
    return max(max_history_id, commit.notes.get(_MAX_ID_KEY, max_history_id))


def read_current_versions(commit: Commit, target_ids: DataFrame) -> DataFrame:
    """Read ``held_seq`` and ``held_revision`` for live documents in the target ids' partitions."""
    versions = commit.read(XML_DOCUMENTS, XML_DOCUMENTS.partitions_of(target_ids))
    return versions.filter(F.col("op") != DELETE).select(
        DOCUMENT_ID,
        F.col("seq").alias("held_seq"),
        F.col("revision").alias("held_revision"),
    )


def record_writes(
    commit: Commit, upserts: DataFrame, origin: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Append upserts to the table, audit log and notification feed without rewriting any data.

    ``upserts`` has the change feed columns plus those from ``read_current_versions``, which are
    null for inserts. It is evaluated multiple times.
    """
    revision = (zero_if_null(F.col("held_revision")) + 1).alias("revision")
    versions = changes.latest_changes(upserts).select(
        DOCUMENT_ID, F.col("held_seq").alias("seq"), revision, "op", *DOCUMENT_FIELDS
    )
    notifications = changes.build_notifications(upserts, rules)
    commit.append(XML_DOCUMENTS, versions)
    commit.append(
        AUDIT_LOG, changes.build_audit_log(upserts).withColumn("origin", F.lit(origin))
    )
    commit.append(DOCUMENT_FEED, notifications.withColumn("origin", F.lit(origin)))
    if (max_id := upserts.agg(F.max(DOCUMENT_ID)).first()[0]) is not None:
        commit.notes[_MAX_ID_KEY] = max(max_id, commit.notes.get(_MAX_ID_KEY, max_id))


def build_store_report(output: OutputFolder) -> DataFrame:
    """Report the current state and audit log and notification counts of every id ever written."""
    snapshot = output.snapshot()
    is_present = F.col("op") != DELETE
    state_cols = (
        F.when(is_present, F.col(c)).alias(c)
        for c in ("estado", "xml_texto", "observaciones")
    )
    ids_by_metric = {
        "log_rows": read_audit_log(output).select(DOCUMENT_ID),
        "notifications": snapshot.read(DOCUMENT_FEED).select(
            F.col("payload").cast("bigint")
        ),
    }
    counts = (
        union_tables(
            ids.toDF(DOCUMENT_ID).withColumn(name, F.lit(1))
            for name, ids in ids_by_metric.items()
        )
        .groupBy(DOCUMENT_ID)
        .agg(*(F.count(name).alias(name) for name in ids_by_metric))
    )
    documents = snapshot.read(XML_DOCUMENTS).select(
        DOCUMENT_ID, is_present.alias("present"), *state_cols
    )
    return documents.join(counts, DOCUMENT_ID, "left").fillna(0, list(ids_by_metric))
