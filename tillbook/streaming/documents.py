"""Streams the change feed into the audit log, the notification feed and the XML invoice table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.jobs.xml_store import (
    CHANGE_FEED,
    DOCUMENT_FEED,
    STREAMING_AUDIT_LOG,
    XML_DOCUMENTS,
    to_document_versions,
)
from tillbook.operators.changes import (
    DOCUMENT_ID,
    build_audit_log,
    latest_changes,
    build_notifications,
)
from tillbook.operators.joins import union_tables
from tillbook.sources.output import Commit, OutputFolder
from tillbook.streaming.deliveries import (
    detect_updated_keys,
    deduplicate_by_sequence,
    start_deduplicated_append,
)
from tillbook.streaming.runner import start, start_file_sink

WATERMARK_DELAY_TRANSACTIONS = 1_000_000


def start_audit_log(
    changes: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Log every insert and update exactly once, even if it is redelivered or arrives late.

    Batches neither read the log nor add to the output folder's manifest.
    """
    return start_file_sink(
        STREAMING_AUDIT_LOG,
        deduplicate_by_sequence(build_audit_log(changes), "seq"),
        output,
        every,
    )


def start_document_feed(
    changes: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    horizon: int = WATERMARK_DELAY_TRANSACTIONS,
) -> StreamingQuery:
    """Emit one notification per document and transaction, even if the transaction spans batches.

    The stored feed is read only for transactions whose ID is at least ``horizon`` below the highest
    seen so far. ``horizon`` trades state size against these lookups and never affects the output.
    """
    notifications = build_notifications(changes, rules).withColumn(
        "origin", F.lit(CHANGE_FEED)
    )
    return start_deduplicated_append(
        DOCUMENT_FEED, notifications, "txn_id", horizon, output, every
    )


def start_current_documents(
    changes: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert changes into the XML invoice table, skipping stale and duplicate ones.

    The state tracks only each document's latest ``seq``; payloads bypass the state store.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        latest = latest_changes(batch, "seq", F.bool_or("advanced").alias("is_newer"))
        commit.append(
            XML_DOCUMENTS, latest.filter("is_newer").drop("advanced", "is_newer")
        )

    updated_keys = detect_updated_keys(changes, DOCUMENT_ID, "seq").withColumn(
        "advanced", F.lit(True)
    )
    combined = union_tables([to_document_versions(changes), updated_keys])
    return start(
        XML_DOCUMENTS.name, combined, output, process_batch, every, mode="update"
    )
