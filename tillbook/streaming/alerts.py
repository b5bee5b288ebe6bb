"""Streaming alerts for stalled documents, invoice service outages and number range exhaustion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.dates import timestamp_ntz_lit, add_minutes
from tillbook.functions.money import zero_if_null
from tillbook.operators.changes import DOCUMENT_ID, is_write, find_wait_periods
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.reports.numbering import AUTHORISATION_KEY, with_parsed_numbers
from tillbook.sources.output import Commit, OutputFolder, Table
from tillbook.sources.partitions import partition_by_block
from tillbook.streaming.runner import kept, start, start_appending

STALLED_AFTER_MINUTES = 60

BURST_WINDOW = "60 minutes"
BURST_SLIDE = "15 minutes"
BURST_MIN_RETRIES = 3
BURST_ONE_CHANGE_IN = 5

RANGE_THRESHOLDS = (80, 90, 100)


def _sum_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end").agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("changes", "retries", "retried_documents")
        )
    )


STATUS_CHANGES = Table(
    "status_changes", partition_by_block(DOCUMENT_ID), combine=lambda df: df.distinct()
)
OPEN_WAITS = Table("open_waits")
STALLED_DOCUMENTS = Table("stalled_documents", partition_by_block(DOCUMENT_ID))

COUNTED_CHANGES = Table("counted_changes", partition_by_block("seq"))
COUNTED_RETRIES = Table("counted_retries", partition_by_block(DOCUMENT_ID))
RETRY_WINDOWS = Table("retry_windows", combine=_sum_windows)

RANGE_ALERTS = Table("range_alerts", key=(*AUTHORISATION_KEY, "threshold"))


def start_stalled_documents(
    changes: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain an alert for each wait period that exceeds the stall threshold in event time.

    A late-arriving change can retract or raise an alert, so each batch re-evaluates its documents.
    For all other documents, it checks only the open waits that began within the last hour.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        commit.append(STATUS_CHANGES, batch)
        with kept(
            batch.groupBy(DOCUMENT_ID).agg(F.max("txn_ts").alias("txn_ts"))
        ) as affected_documents:
            event_time = _advance_event_time(affected_documents, commit)
            _update_stalled_documents(
                affected_documents.select(DOCUMENT_ID), event_time, commit, rules
            )

    statuses = changes.select(
        DOCUMENT_ID, "seq", "op", "estado", "tienda_pos", "txn_ts"
    )
    return start(STALLED_DOCUMENTS.name, statuses, output, process_batch, every)


def _update_stalled_documents(
    affected_ids: DataFrame, event_time: datetime, commit: Commit, rules: Rules
) -> None:
    history = commit.read(STATUS_CHANGES, STATUS_CHANGES.partitions_of(affected_ids))
    candidates = find_wait_periods(
        join_lookup(history, affected_ids, [DOCUMENT_ID], "left_semi"), rules
    )
    if commit.has(OPEN_WAITS):
        unaffected_waits = commit.read(OPEN_WAITS).join(
            affected_ids, DOCUMENT_ID, "left_anti"
        )
        candidates = candidates.unionByName(unaffected_waits)

    wait_end = F.coalesce("resolved_at", timestamp_ntz_lit(event_time))
    is_stalled = wait_end > add_minutes(F.col("waiting_since"), STALLED_AFTER_MINUTES)
    with kept(candidates):
        commit.merge(
            STALLED_DOCUMENTS, candidates.filter(is_stalled), replacing=affected_ids
        )
        commit.replace(
            OPEN_WAITS, candidates.filter(~is_stalled & F.isnull("resolved_at"))
        )


def _advance_event_time(batch: DataFrame, commit: Commit) -> datetime:
    """Record and return the latest transaction time across this batch and all previous ones."""
    note_key = f"{STALLED_DOCUMENTS.name}.clock"
    previous_time = (
        datetime.fromisoformat(commit.notes[note_key])
        if note_key in commit.notes
        else datetime.min
    )
    event_time = max(
        previous_time, batch.agg(F.max("txn_ts")).first()[0] or previous_time
    )
    commit.notes[note_key] = event_time.isoformat()
    return event_time


def start_retry_bursts(
    changes: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Count changes, retries and retried documents in sliding windows.

    Changes and (window, document) pairs are deduplicated against previous batches, so all three
    counts are additive across batches.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        window = F.window("txn_ts", BURST_WINDOW, BURST_SLIDE)
        window_cols = ("window_start", "window_end")
        with kept(batch):
            commit.append_new(COUNTED_CHANGES, batch, ["seq"])
        new_changes = (
            commit.added(COUNTED_CHANGES)
            .select(window.alias("window"), DOCUMENT_ID, "retries")
            .select("window.start", "window.end", DOCUMENT_ID, "retries")
            .toDF(*window_cols, DOCUMENT_ID, "retries")
        )
        retried_documents = new_changes.filter(F.col("retries") > 0).select(
            *window_cols, DOCUMENT_ID
        )
        commit.append_new(COUNTED_RETRIES, retried_documents, retried_documents.columns)
        counts = [
            new_changes.withColumn("changes", F.lit(1)),
            commit.added(COUNTED_RETRIES).withColumn("retried_documents", F.lit(1)),
        ]
        commit.append(RETRY_WINDOWS, union_tables(counts))

    retries = (F.col("estado") == rules.retry_status).cast("int").alias("retries")
    writes = changes.filter(is_write()).select("seq", DOCUMENT_ID, "txn_ts", retries)
    return start(RETRY_WINDOWS.name, writes, output, process_batch, every)


def read_retry_bursts(output: OutputFolder) -> DataFrame:
    """Return the windows in which retries were frequent enough to suggest an outage."""
    retries = F.col("retries")
    return output.read(RETRY_WINDOWS).filter(
        (retries >= BURST_MIN_RETRIES)
        & (retries * BURST_ONE_CHANGE_IN >= F.col("changes"))
    )


def compute_range_alerts(fiscal_numbers: DataFrame) -> DataFrame:
    """Return each authorisation's first number to reach each usage threshold. Supports streaming."""

    def count_up_to(end_col: str) -> Column:
        return (F.col(end_col) - F.col("range_start") + 1).cast("decimal(20,0)")

    return (
        with_parsed_numbers(fiscal_numbers)
        .dropna(subset=[*AUTHORISATION_KEY, "fecha_carga"])
        .filter(F.col("range_end") >= F.col("range_start"))
        .withColumn("threshold", F.explode(F.lit(list(RANGE_THRESHOLDS))))
        .filter(
            count_up_to("number") * 100 >= count_up_to("range_end") * F.col("threshold")
        )
        .groupBy(*AUTHORISATION_KEY, "threshold")
        .agg(
            F.min(F.struct(F.col("fecha_carga").alias("reached_at"), "number")).alias(
                "first"
            )
        )
        .select(*AUTHORISATION_KEY, "threshold", "first.*")
    )


def start_range_alerts(
    fiscal_numbers: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``range_alerts`` table. The state holds up to three rows per authorisation."""
    return start_appending(
        RANGE_ALERTS, compute_range_alerts(fiscal_numbers), output, every, "update"
    )
