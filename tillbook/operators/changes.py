"""Derives document state and history from the change feed (CDC) of the XML invoice table.

``seq`` identifies a change and orders the changes within a document. A change may be delivered
twice, late or out of order, and ``txn_ts`` is not monotonic, so ordering never relies on arrival
order or timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import timestamp_ntz_lit
from tillbook.functions.records import is_true, matching_labels
from tillbook.functions.text import fingerprint
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.skew import aggregate_with_skew_handling, has_hot_key

DOCUMENT_ID = "id_transaccion"
DOCUMENT_FIELDS = (
    "prefijo",
    "numero",
    "xml_texto",
    "xml_cufe",
    "xml_qr",
    "fecha_pos",
    "transaccion",
    "terminal",
    "tienda_pos",
    "estado",
    "observaciones",
    "fecha_proceso",
)
LOGGED_FIELDS = (
    "prefijo",
    "numero",
    "xml_texto",
    "xml_cufe",
    "xml_qr",
    "estado",
    "observaciones",
)
CONTENT_FIELDS = ("numero", "prefijo", "xml_cufe", "xml_qr", "xml_texto")
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def is_write() -> Column:
    """Return whether a change is an insert or an update."""
    return F.col("op").isin(INSERT, UPDATE)


def should_notify(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a change needs a notification: an insert, or an update to a pending status."""
    is_pending = F.col("estado").isin(*rules.announced_statuses)
    return (F.col("op") == INSERT) | ((F.col("op") == UPDATE) & is_pending)


def build_audit_log(changes: DataFrame) -> DataFrame:
    """Build a log row per delivered insert or update, dated by ``txn_ts``. Supports streaming."""
    processed_at = F.col("txn_ts").alias("fecha_proceso")
    return changes.filter(is_write()).select(
        "seq", DOCUMENT_ID, *LOGGED_FIELDS, processed_at
    )


def build_notifications(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a notification with the document id for each qualifying change. Supports streaming."""
    return changes.filter(should_notify(rules)).select(
        "txn_id",
        F.col(DOCUMENT_ID).cast("string").alias("payload"),
        F.lit(rules.notification_channel).alias("channel"),
    )


def deduplicate_notifications(notifications: DataFrame) -> DataFrame:
    """Deduplicate notifications per transaction. For streams, use ``start_deduplicated_append``."""
    return notifications.distinct()


def latest_changes(
    changes: DataFrame, order: Column | str = "seq", *extra: Column
) -> DataFrame:
    """Return each document's latest change, including deletes, plus any ``extra`` aggregates.

    The aggregates cover all of a document's changes. Older changes are dropped before the shuffle.
    """
    latest_cols = [
        F.max_by(name, order).alias(name)
        for name in changes.columns
        if name != DOCUMENT_ID
    ]
    return changes.groupBy(DOCUMENT_ID).agg(*latest_cols, *extra)


def drop_deleted(latest: DataFrame) -> DataFrame:
    """Convert ``latest_changes`` output to the document table by dropping deleted documents."""
    return latest.filter(F.col("op") != DELETE).select(DOCUMENT_ID, *DOCUMENT_FIELDS)


def current_documents(changes: DataFrame) -> DataFrame:
    """Return the document table after all changes. Batch input is profiled to size its tasks."""
    if changes.isStreaming:
        return drop_deleted(latest_changes(changes))
    return drop_deleted(
        aggregate_with_skew_handling(changes, [DOCUMENT_ID], latest_changes)
    )


def get_documents_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each document's state just before ``as_of`` and whether it has changed since."""
    fields = [name for name in LOGGED_FIELDS if name != "xml_qr"]
    is_before = F.col("txn_ts") < timestamp_ntz_lit(as_of)
    seq_before = F.when(is_before, F.col("seq"))
    return (
        changes.groupBy(DOCUMENT_ID)
        .agg(
            *(F.max_by(name, seq_before).alias(name) for name in ("op", *fields)),
            F.bool_or(~is_before).alias("changed_since"),
        )
        .filter(F.col("op") != DELETE)
        .drop("op")
    )


def order_changes_by_document(
    changes: DataFrame, *columns: Column | str
) -> OrderedGroups:
    """Select ``columns``, deduplicate the changes and order them by ``seq`` per document."""
    is_skewed = has_hot_key(changes, [DOCUMENT_ID])
    projected = changes.select(DOCUMENT_ID, "seq", *columns)
    deduplicated = (
        projected if is_skewed else projected.repartition(DOCUMENT_ID)
    ).distinct()
    return OrderedGroups.of(deduplicated, [DOCUMENT_ID], ["seq"], is_skewed)


def build_status_history(changes: DataFrame) -> DataFrame:
    """Return one row per document and contiguous period in the same status (SCD Type 2)."""
    prev_change = F.col("before")
    next_change = F.col("after")
    is_not_delete = F.col("op") != DELETE

    def is_same_period(neighbour: Column) -> Column:
        return is_true(
            (neighbour["op"] != DELETE) & (neighbour["estado"] == F.col("estado"))
        )

    with_periods = (
        order_changes_by_document(changes, "op", "estado", "txn_ts")
        .previous("before", "op", "estado")
        .following("after", "op", "estado", "txn_ts")
        .running_sum(
            "period_no", (is_not_delete & ~is_same_period(prev_change)).cast("int")
        )
        .rows()
    )
    return (
        with_periods.filter(is_not_delete)
        .groupBy(
            DOCUMENT_ID, F.col("period_no").cast("int").alias("period_no"), "estado"
        )
        .agg(
            F.min_by("txn_ts", "seq").alias("valid_from"),
            F.max(F.when(~is_same_period(next_change), next_change["txn_ts"])).alias(
                "valid_to"
            ),
            F.count("*").alias("changes"),
        )
    )


def find_content_changes(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find updates that modified a populated invoice content field, and list the fields modified.

    Only hashes of the content fields are shuffled.
    """
    digests = [fingerprint(F.col(name)).alias(name) for name in CONTENT_FIELDS]
    prev_change = F.col("before")
    is_accepted = (F.col("estado") == rules.accepted_status).cast("int")
    modified_flags = {
        name: prev_change[name].isNotNull() & ~prev_change[name].eqNullSafe(F.col(name))
        for name in CONTENT_FIELDS
    }
    return (
        order_changes_by_document(changes, "op", "estado", "txn_ts", *digests)
        .previous("before", "seq", *CONTENT_FIELDS)
        .running_sum("acceptances", is_accepted)
        .rows()
        .filter(F.col("op") == UPDATE)
        .select(
            "seq",
            DOCUMENT_ID,
            "txn_ts",
            prev_change["seq"].alias("previous_seq"),
            matching_labels(modified_flags).alias("fields"),
            (F.col("acceptances") > is_accepted).alias("after_acceptance"),
        )
        .filter(F.size("fields") > 0)
    )


def find_wait_periods(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each change that left its document pending, with the timestamp of the next change."""
    return (
        order_changes_by_document(changes, "op", "estado", "tienda_pos", "txn_ts")
        .following("after", "txn_ts")
        .rows()
        .filter(is_write() & F.col("estado").isin(*rules.announced_statuses))
        .select(
            "seq",
            DOCUMENT_ID,
            "tienda_pos",
            "estado",
            F.col("txn_ts").alias("waiting_since"),
            F.col("after.txn_ts").alias("resolved_at"),
        )
    )
