"""Tests that streaming results are independent of arrival order, batching and restarts."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from tests.support.tables import (
    SOLD_AT,
    append_parquet_file,
    change,
    scan,
    tender,
    write_tables,
)
from tillbook.plans import streams
from tillbook.sources.output import OutputFolder
from tillbook.sources.schemas import FEEDS
from tillbook.sources.tables import stream_table
from tillbook.streaming import customers, vat

STREAMED_TABLES = (*FEEDS, "document_changes")
PLANS = [
    streams.new_document_feed,
    streams.current_documents,
    streams.stream_stalled_documents,
    streams.stream_retry_bursts,
    streams.stream_range_alerts,
    streams.stream_invoices,
    streams.stream_ticket_readiness,
    streams.stream_hourly_vat,
    streams.stream_customer_eligibility,
    streams.stream_till_sessions,
]


def test_every_scan_is_counted_or_quarantined(spark, messy, messy_rows, tmp_path):
    hourly_df = streams.stream_hourly_vat(spark, messy, str(tmp_path))
    aggregated_count = sum(row.scans for row in hourly_df.collect())
    quarantined_count = (
        OutputFolder(spark, str(tmp_path)).read(vat.QUARANTINED_SCANS).count()
    )
    assert 0 < quarantined_count == len(messy_rows["pos_scans"]) - aggregated_count


def test_stalled_alerts_update_with_event_time_and_late_changes(spark, tmp_path):
    def process_changes(*changes: dict) -> list[int]:
        append_parquet_file(tmp_path, "document_changes", list(changes))
        alerts_df = streams.stream_stalled_documents(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [alert.seq for alert in alerts_df.collect()]

    assert process_changes(change(0), change(60, id_transaccion=2, estado=2)) == []
    assert process_changes(change(61, id_transaccion=2, estado=3)) == [0]
    assert process_changes(change(30, estado=2)) == []
    assert process_changes(
        change(10, estado=2, txn_ts=SOLD_AT + timedelta(hours=5))
    ) == [0]


def test_late_tender_merges_multi_day_sessions(spark, tmp_path):
    def process_tenders(*half_hour_offsets: int) -> list[tuple]:
        event_times = [
            SOLD_AT + timedelta(minutes=30 * offset) for offset in half_hour_offsets
        ]
        append_parquet_file(
            tmp_path, "tenders", [tender(fecha_hora=time) for time in event_times]
        )
        sessions_df = streams.stream_till_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [
            (row.tender_count, row.tickets) for row in sorted(sessions_df.collect())
        ]

    assert process_tenders(-2, *range(150), *range(151, 300)) == [
        (1, 1),
        (150, 1),
        (149, 1),
    ]
    assert process_tenders(150) == [(1, 1), (300, 1)]


@pytest.mark.parametrize(
    "plan", [streams.stream_invoices, streams.stream_till_sessions]
)
def test_micro_batch_skips_unrelated_date_partitions(
    spark, tmp_path, side_by_side, plan
):
    def check(plan):
        folder = write_tables(
            tmp_path / plan.__name__, pos_scans=[scan()], tenders=[tender()]
        )
        output = Path(folder, "output")
        plan(spark, folder, str(output))
        earlier_files = list(output.glob("*/*/*=2024*15/*.parquet"))
        assert len(earlier_files) == 2
        for file in earlier_files:
            file.write_text("deliberately unreadable")

        later_tender = tender(
            fecha_pos="20240320", fecha_hora=SOLD_AT + timedelta(days=5)
        )
        append_parquet_file(folder, "tenders", [later_tender])
        plan(spark, folder, str(output))
        assert len(list(output.glob("*/*/*=2024*20"))) == 2

    side_by_side(check)


def test_heavy_hitter_counts_stay_within_error_bounds(spark, tmp_path):
    exact_counts = Counter(
        {"1": 3000, "2": 101, "3": 70, "4": 45} | {str(n): 1 for n in range(10, 16_800)}
    )
    customer_numbers = Random(3).sample(
        list(exact_counts.elements()), exact_counts.total()
    )
    for batch_id in range(4):
        batch_numbers = [
            *customer_numbers[batch_id::4],
            None,
            "000",
            *["999999999999"] * 500,
        ]
        append_parquet_file(
            tmp_path,
            "tenders",
            [{"numero_cliente": number} for number in batch_numbers],
        )

    output = OutputFolder(spark, str(tmp_path / "output"))
    tenders_df = stream_table(spark, str(tmp_path), "tenders", files_per_batch=1)
    customers.start_heavy_customers(tenders_df, output).awaitTermination()
    heavy_hitters = customers.read_heavy_customers(output).collect()
    assert {"1", "2"} <= {row.customer for row in heavy_hitters} <= {"1", "2", "3"}
    for row in heavy_hitters:
        assert row.total == exact_counts.total()
        assert 0 <= exact_counts[row.customer] - row.uses <= row.total / 1000
    assert output.read(customers.CUSTOMER_COUNTERS).count() <= customers.MAX_COUNTERS
