"""Tests that partition counts scale with the input, bounding task size without changing results."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_named_query
from tests.support.tables import change, fiscal_number, scan, tender, write_tables
from tillbook.operators.changes import current_documents
from tillbook.operators.lines import group_scans_into_lines
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    PARTITION_ROWS_SETTING,
    choose_partition_count,
)
from tillbook.plans import models, reports, steps
from tillbook.plans.common import read_changes, read_partitioned_scans


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write 50 tickets over five days, each with 12 scans, a tender and a fiscal number."""
    keys = [({"fecha_pos": f"2024031{n % 5 + 3}"}, str(n)) for n in range(50)]
    return write_tables(
        tmp_path_factory.mktemp("tickets"),
        pos_scans=[
            scan(trx=trx, codigo=str(n), **day) for day, trx in keys for n in range(12)
        ],
        tenders=[tender(transaccion=trx, **day) for day, trx in keys],
        fiscal_numbers=[fiscal_number(nro_transaccion=trx, **day) for day, trx in keys],
        stores=[{"numero": "002"}],
        document_changes=[change(1)],
    )


@pytest.fixture(scope="module")
def with_hot_tickets(tmp_path_factory) -> str:
    """Write 50 tickets with 12 scans each, one with 600 lines, and one with a single 300-scan line."""
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        pos_scans=[
            *(
                scan(trx=str(trx), codigo=str(n))
                for trx in range(50)
                for n in range(12)
            ),
            *(scan(trx="50", codigo=str(n)) for n in range(600)),
            *[scan(trx="51", codigo=None)] * 300,
        ],
        stores=[{"numero": "002"}],
        document_changes=[
            change(n, id_transaccion=n, transaccion=str(n), estado=n % 3 + 2)
            for n in range(40, 51)
        ],
    )


@pytest.fixture(scope="module")
def with_many_documents(tmp_path_factory) -> str:
    """Write 600 documents, 200 of which share a ticket, plus one document with 300 changes."""
    return write_tables(
        tmp_path_factory.mktemp("documents"),
        pos_scans=[scan(trx=str(trx)) for trx in range(390, 410)],
        stores=[{"numero": "002"}],
        document_changes=[
            *(
                change(
                    n, id_transaccion=n, transaccion=str(min(n, 400)), estado=n % 3 + 2
                )
                for n in range(600)
            ),
            *(
                change(n, id_transaccion=600, transaccion="401", estado=n % 5)
                for n in range(600, 900)
            ),
        ],
    )


def max_partition_rows(df: DataFrame) -> int:
    # Collect full rows so the optimizer cannot prune any step from the plan.
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.fixture
def partition_counts(spark, configure, monkeypatch) -> list[int | None]:
    """Record the partition count passed to each repartition call, targeting 100 rows per task."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(PARTITION_ROWS_SETTING, 100)
    # With this limit, the skew probe counts every row instead of sampling.
    configure(MAX_GROUP_ROWS_SETTING, 100)
    counts, dataframe_cls = [], type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def record_repartition(df, count_or_col, *cols):
        counts.append(count_or_col if isinstance(count_or_col, int) else None)
        return original_repartition(df, count_or_col, *cols)

    monkeypatch.setattr(dataframe_cls, "repartition", record_repartition)
    return counts


def test_partition_count_scales_with_row_count(spark, partition_counts):
    assert [
        choose_partition_count(spark, row_count) for row_count in (0, 100, 101, 10**6)
    ] == [None, None, 2, 10**4]


def test_sales_rollup_partitions_scale_with_scan_count(spark, folder, partition_counts):
    result = reports.sales_rollup(spark, folder)
    assert partition_counts == [6]
    assert_same_rows(result, run_named_query(folder, "sales_rollup"))


def test_basket_partitions_scale_with_total_then_frequent_item_scans(
    spark, tmp_path, partition_counts
):
    scans = [
        scan(trx=str(n), codigo=code) for n in range(200) for code in ("a", "b", str(n))
    ]
    itemsets_df = models.frequent_baskets(
        spark, write_tables(tmp_path, pos_scans=scans)
    )
    assert partition_counts == [6, 4]
    assert itemsets_df.collect() == [(["a", "b"], 2, 200, 1.0)]


def test_line_numbering_partitions_scale_with_scan_count(
    spark, folder, partition_counts
):
    result = steps.number_lines(spark, folder)
    assert partition_counts == [6]
    assert_same_rows(result, run_named_query(folder, "number_lines"))


def test_hot_ticket_scans_are_partitioned_by_line(spark, tmp_path, partition_counts):
    folder = write_tables(tmp_path, pos_scans=[scan(codigo=str(n)) for n in range(600)])
    lines_df = group_scans_into_lines(read_partitioned_scans(spark, folder))
    assert max_partition_rows(lines_df) < 200
    assert lines_df.count() == 600


def test_hot_group_slices_scale_with_row_count(spark, partition_counts):
    groups = OrderedGroups.of(
        spark.range(1000).withColumn("key", F.lit(0)), ["key"], ["id"]
    )
    numbered_df = groups.numbered("place").rows()
    assert max_partition_rows(numbered_df) < 200
    assert numbered_df.filter(F.col("place") == F.col("id") + 1).count() == 1000


def test_vat_reconciliation_partitions_scale_with_scan_count(
    spark, folder, partition_counts
):
    result = reports.vat_return_reconciliation(spark, folder)
    assert partition_counts == [6]
    assert_same_rows(result, run_named_query(folder, "vat_return_reconciliation"))


def test_vat_reconciliation_aggregates_hot_tickets_separately(
    spark, with_hot_tickets, partition_counts
):
    result = reports.vat_return_reconciliation(spark, with_hot_tickets)
    # Three shuffles: all scans by ticket, hot-ticket scans by line, then lines by ticket.
    assert partition_counts == [15, 9, 15]
    assert_same_rows(
        result, run_named_query(with_hot_tickets, "vat_return_reconciliation")
    )


def test_vat_reconciliation_partitions_scale_with_change_then_document_count(
    spark, with_many_documents, partition_counts
):
    result = reports.vat_return_reconciliation(spark, with_many_documents)
    assert partition_counts == [None, 9, 7]
    assert_same_rows(
        result, run_named_query(with_many_documents, "vat_return_reconciliation")
    )


def test_current_documents_are_distributed_across_partitions(
    spark, with_many_documents, partition_counts
):
    documents_df = current_documents(read_changes(spark, with_many_documents))
    assert max_partition_rows(documents_df) < 200
    statuses = sorted(documents_df.select("id_transaccion", "estado").collect())
    assert statuses == [*((n, n % 3 + 2) for n in range(600)), (600, 4)]
