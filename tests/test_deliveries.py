"""Tests that change streams deduplicate using streaming state without dropping late changes."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from tests.support.compare import assert_same_rows, run_named_query
from tests.support.faults import stopped
from tests.support.tables import SOLD_AT, append_parquet_file, change, write_tables
from tillbook.jobs.xml_store import STREAMING_AUDIT_LOG, XML_DOCUMENTS, read_audit_log
from tillbook.plans import streams
from tillbook.sources.output import OutputFolder
from tillbook.sources.tables import stream_table
from tillbook.streaming import documents
from tillbook.streaming.deliveries import SEQUENCE_BLOCK_SIZE

CHANGES_TABLE = "document_changes"


def run_stream_to_completion(
    spark, start_query, folder: Path, files_per_batch: int | None = None, **options
) -> list:
    """Stream the changes in ``folder`` to completion and return per-batch state operator metrics."""
    changes_df = stream_table(spark, str(folder), CHANGES_TABLE, files_per_batch)
    query = start_query(
        changes_df, OutputFolder(spark, str(folder / "output")), **options
    )
    query.awaitTermination()
    return [
        metrics
        for progress in query.recentProgress
        for metrics in progress.stateOperators
    ]


def test_existing_feed_is_read_only_when_notifications_are_late(spark, tmp_path):
    def process_transactions(*txn_ids: int) -> None:
        append_parquet_file(
            tmp_path, CHANGES_TABLE, [change(txn_id) for txn_id in txn_ids]
        )
        run_stream_to_completion(
            spark, documents.start_document_feed, tmp_path, horizon=10
        )

    process_transactions(5, 90, 91, 100)
    (file,) = tmp_path.glob("output/document_feed/*/*/*.parquet")
    original_bytes = file.read_bytes()
    file.write_text("deliberately unreadable")
    process_transactions(91, 92, 92, 100)
    file.write_bytes(original_bytes)
    process_transactions(5, 6, 6, 90, 92, 93)
    feed_df = streams.new_document_feed(
        spark, str(tmp_path), str(tmp_path / "output"), horizon=10
    )
    assert sorted(row.txn_id for row in feed_df.collect()) == [
        5,
        6,
        90,
        91,
        92,
        93,
        100,
    ]


def test_feed_state_size_is_bounded_by_horizon(spark, tmp_path):
    for first_seq in range(1, 600, 100):
        append_parquet_file(
            tmp_path,
            CHANGES_TABLE,
            [change(seq) for seq in range(first_seq, first_seq + 100)],
        )
    state_metrics = run_stream_to_completion(
        spark, documents.start_document_feed, tmp_path, 1, horizon=10
    )
    assert (
        len(state_metrics) == 6
        and max(metrics.numRowsTotal for metrics in state_metrics) <= 120
    )


@pytest.mark.parametrize("idle_batches", [False, True])
def test_feed_is_exactly_once_despite_crashes_horizon_changes_and_clock_skew(
    spark, tmp_path, configure, idle_batches
):
    configure("spark.sql.streaming.noDataMicroBatches.enabled", idle_batches)
    rng = Random(4)
    folder = write_tables(tmp_path / "tables")
    output = str(tmp_path / "output")

    def run_batch(batch: int, horizon: int):
        txn_ids = [-3, 0, 2**62, *rng.choices(range(1, 20 * batch), k=80)]
        timestamps = (SOLD_AT + timedelta(days=rng.randint(-99, 99)) for _ in txn_ids)
        rows = enumerate(zip(txn_ids, timestamps), 100 * batch)
        append_parquet_file(
            folder,
            CHANGES_TABLE,
            [
                change(seq, txn_id=txn_id, txn_ts=txn_ts)
                for seq, (txn_id, txn_ts) in rows
            ],
        )
        return streams.new_document_feed(spark, folder, output, horizon)

    with stopped(output, published=True):
        run_batch(batch=1, horizon=5)
    with stopped(output, published=False):
        run_batch(batch=2, horizon=5)
    run_batch(batch=3, horizon=1)
    assert_same_rows(
        run_batch(batch=4, horizon=50), run_named_query(folder, "new_document_feed")
    )


def test_stale_and_duplicate_changes_are_not_written(spark, tmp_path):
    def apply_and_list_writes(*changes: dict) -> list[list[int]]:
        append_parquet_file(tmp_path, CHANGES_TABLE, list(changes))
        run_stream_to_completion(spark, documents.start_current_documents, tmp_path)
        (write_paths,) = (
            OutputFolder(spark, str(tmp_path / "output"))
            .snapshot()
            .folders(XML_DOCUMENTS)
        )
        return [
            sorted(row.seq for row in spark.read.parquet(path).collect())
            for path in write_paths
        ]

    delete_change = change(8, id_transaccion=2, op="DELETE")
    assert apply_and_list_writes(change(3), change(5), delete_change) == [[5, 8]]
    assert apply_and_list_writes(change(4), change(5), change(7, id_transaccion=2)) == [
        [5, 8]
    ]
    assert apply_and_list_writes(change(6), change(9), change(9), delete_change) == [
        [5, 8],
        [9],
    ]


def test_audit_log_recovers_from_crashes_between_out_of_order_batches(
    spark, messy, messy_rows, tmp_path
):
    shuffled = Random(7).sample(
        messy_rows[CHANGES_TABLE], len(messy_rows[CHANGES_TABLE])
    )
    output = tmp_path / "output"
    commit_log = output / "_streams" / STREAMING_AUDIT_LOG / "commits"
    sink_log = output / STREAMING_AUDIT_LOG / "_spark_metadata"
    # Delete log entries to simulate a crash just after the sink commits a batch, then one just before.
    for batch, incomplete_logs in enumerate([[commit_log], [commit_log, sink_log], []]):
        append_parquet_file(tmp_path, CHANGES_TABLE, shuffled[batch::3])
        audit_df = streams.document_audit_log(spark, str(tmp_path), str(output))
        for log_dir in incomplete_logs:
            (log_dir / str(batch)).unlink()
            (log_dir / f".{batch}.crc").unlink()
    assert_same_rows(audit_df, run_named_query(messy, "document_audit_log"))


def test_audit_log_batch_cost_does_not_grow_with_history(spark, tmp_path):
    append_parquet_file(
        tmp_path, CHANGES_TABLE, [change(seq) for seq in range(SEQUENCE_BLOCK_SIZE)]
    )
    run_stream_to_completion(spark, documents.start_audit_log, tmp_path)
    backups = {file: file.read_bytes() for file in tmp_path.glob("output/*/*.parquet")}
    for file in backups:
        file.write_text("deliberately unreadable")
    for seq in range(11):
        append_parquet_file(
            tmp_path, CHANGES_TABLE, [change(seq), change(SEQUENCE_BLOCK_SIZE + seq)]
        )
    state_metrics = run_stream_to_completion(
        spark, documents.start_audit_log, tmp_path, files_per_batch=1
    )
    for file, original_bytes in backups.items():
        file.write_bytes(original_bytes)

    assert [metrics.numRowsTotal for metrics in state_metrics] == [2] * 11
    assert not (tmp_path / "output/_commits").exists()
    assert (
        tmp_path / "output" / STREAMING_AUDIT_LOG / "_spark_metadata/9.compact"
    ).exists()
    audit_df = read_audit_log(OutputFolder(spark, str(tmp_path / "output")))
    assert sorted(row.seq for row in audit_df.collect()) == list(
        range(SEQUENCE_BLOCK_SIZE + 11)
    )


def test_audit_log_preserves_edge_case_values(spark, tmp_path):
    valid_change = change(1)
    edge_cases = [
        valid_change
        | {"seq": -(2**63), "id_transaccion": 2**63 - 1, "txn_ts": datetime.max},
        valid_change
        | {"seq": -1, "id_transaccion": None, "txn_ts": datetime.min, "estado": None},
        valid_change
        | {"seq": 2**63 - 1, "xml_texto": " \x00é\U0001f600 ", "observaciones": ""},
        valid_change | {"seq": None, "txn_ts": datetime(2024, 3, 10, 2, 30)},
    ]
    folder = write_tables(
        tmp_path, document_changes=[*edge_cases, *[valid_change] * 25_000, *edge_cases]
    )
    audit_df = streams.document_audit_log(spark, folder)
    assert_same_rows(
        audit_df.toArrow().to_pylist(), run_named_query(folder, "document_audit_log")
    )


def test_empty_feed_produces_empty_tables(spark, tmp_path):
    assert read_audit_log(OutputFolder(spark, str(tmp_path))).isEmpty()
    assert streams.xml_document_store(spark, write_tables(tmp_path)).isEmpty()
