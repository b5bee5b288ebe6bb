"""Tests that output commits are atomic and never delete files. Only staged tables are removed."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.faults import stopped
from tillbook.sources import output as output_module
from tillbook.sources.output import OutputFolder, Table, WriteConflict
from tillbook.sources.partitions import BY_BUSINESS_DATE, MALFORMED_DATE_FOLDERS
from tillbook.sources.scratch import staged, staging_scope

UNPARTITIONED_TABLE = Table("plain")
DAILY_TABLE = Table("daily", BY_BUSINESS_DATE)
KEYED_TABLE = Table("keyed", BY_BUSINESS_DATE, key=("fecha", "item"), format="json")
AGGREGATED_TABLE = Table(
    "summed",
    BY_BUSINESS_DATE,
    combine=lambda df: df.groupBy("fecha", "item").agg(F.sum("amount").alias("amount")),
)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    def make_df(values: str) -> DataFrame:
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(fecha, item, amount)")

    return make_df


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_interrupted_commit_leaves_tables_unchanged(spark, output, rows, tmp_path):
    with output.commit() as commit:
        commit.append(DAILY_TABLE, rows("('1', 'a', 1)"))
    with stopped(tmp_path), output.commit() as commit:
        commit.replace(DAILY_TABLE, rows("('1', 'a', 2)"))
        commit.append(UNPARTITIONED_TABLE, rows("('1', 'a', 2)"))
        assert collect_sorted_rows(commit.read(DAILY_TABLE)) == [("1", "a", 2)]
    snapshot = OutputFolder(spark, str(tmp_path)).snapshot()
    assert collect_sorted_rows(snapshot.read(DAILY_TABLE)) == [("1", "a", 1)]
    assert not snapshot.has(UNPARTITIONED_TABLE)
    (orphaned_path,) = snapshot.unused_writes()
    assert spark.read.parquet(orphaned_path).first().amount == 2


def test_partition_overwrite_preserves_other_partitions_and_open_readers(
    output, rows, tmp_path
):
    with output.commit() as commit:
        commit.append(
            DAILY_TABLE,
            rows("('1', 'a', 1), ('', 'a', 1), ('../x', 'a', 1), (NULL, 'a', 1)"),
        )
    original_df = output.read(DAILY_TABLE)
    original_files = set(Path(tmp_path).rglob("*"))
    with output.commit() as commit:
        dates_df = rows("('1', 'any', 0), ('../x', 'any', 0)").select("fecha")
        commit.merge(DAILY_TABLE, rows("('1', 'b', 2)"), replacing=dates_df)
    assert collect_sorted_rows(output.read(DAILY_TABLE)) == [
        ("", "a", 1),
        ("1", "b", 2),
        (None, "a", 1),
    ]
    assert original_df.count() == 4
    assert original_files <= set(Path(tmp_path).rglob("*"))


def test_malformed_dates_are_bucketed_and_replaced_individually(spark, output):
    malformed_df = spark.range(200).select(
        F.format_string("day %d", "id").alias("fecha"), "id"
    )
    with output.commit() as commit:
        commit.append(DAILY_TABLE, malformed_df)
        updates_df = malformed_df.filter("id = 7").withColumn("id", -F.col("id"))
        commit.merge(
            DAILY_TABLE, updates_df, updates_df.select("fecha"), updates_df.columns
        )
    assert len(output.snapshot().folders(DAILY_TABLE)) == MALFORMED_DATE_FOLDERS
    assert sorted(row.id for row in output.read(DAILY_TABLE).collect()) == [
        -7,
        *range(7),
        *range(8, 200),
    ]


def test_merge_deletes_matching_keys_and_inserts_rows(output, rows):
    with output.commit() as commit:
        commit.append(
            DAILY_TABLE,
            rows("('1', 'a', 1), ('1', NULL, 1), ('2', 'a', 1), ('3', 'a', 1)"),
        )
        delete_keys_df = rows("('1', NULL, 0), ('2', 'a', 0)").drop("amount")
        commit.merge(DAILY_TABLE, rows("('3', 'b', 2)"), delete_keys_df)
    assert collect_sorted_rows(output.read(DAILY_TABLE)) == [
        ("1", "a", 1),
        ("3", "a", 1),
        ("3", "b", 2),
    ]


def test_only_new_rows_are_appended(output, rows):
    for values in ("('1', 'a', 1), ('1', 'a', 1)", "('1', 'a', 1), ('1', 'b', 1)"):
        with output.commit() as commit:
            commit.append_new(DAILY_TABLE, rows(values), ["fecha", "item"])
    assert collect_sorted_rows(commit.added(DAILY_TABLE)) == [("1", "b", 1)]
    assert collect_sorted_rows(output.read(DAILY_TABLE)) == [
        ("1", "a", 1),
        ("1", "b", 1),
    ]


def test_compaction_preserves_upserts_and_aggregates(output, rows, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_WRITES_TO_RESOLVE", 4)
    for batch_id in range(1, 7):
        batch_df = rows(
            f"('1', NULL, {batch_id}), ('1', 'only {batch_id % 5}', {batch_id})"
        )
        with output.commit() as commit:
            commit.append(KEYED_TABLE, batch_df)
            commit.append(AGGREGATED_TABLE, batch_df)
    assert [amount for *_, amount in collect_sorted_rows(output.read(KEYED_TABLE))] == [
        5,
        6,
        2,
        3,
        4,
        6,
    ]
    assert [
        amount for *_, amount in collect_sorted_rows(output.read(AGGREGATED_TABLE))
    ] == [5, 7, 2, 3, 4, 21]
    assert [len(writes) for writes in output.snapshot().folders(KEYED_TABLE)] == [3]


def test_concurrent_commits_conflict_only_on_the_same_table(output, rows):
    with output.commit() as slow_commit, output.commit() as quick_commit:
        slow_commit.append(UNPARTITIONED_TABLE, rows("('1', 'slow', 1)"))
        quick_commit.append(DAILY_TABLE, rows("('1', 'quick', 1)"))
    with pytest.raises(
        WriteConflict
    ), output.commit() as slow_commit, output.commit() as quick_commit:
        slow_commit.append(UNPARTITIONED_TABLE, rows("('1', 'refused', 1)"))
        quick_commit.append(UNPARTITIONED_TABLE, rows("('1', 'quick', 1)"))
    assert collect_sorted_rows(output.read(UNPARTITIONED_TABLE)) == [
        ("1", "quick", 1),
        ("1", "slow", 1),
    ]
    assert collect_sorted_rows(output.read(DAILY_TABLE)) == [("1", "quick", 1)]


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    def stage_table() -> Path:
        return Path(staged(spark.range(1)).inputFiles()[0].removeprefix("file:")).parent

    unscoped_path = stage_table()
    with staging_scope(spark):
        outer_path = stage_table()
        with staging_scope(spark):
            inner_path = stage_table()
        assert outer_path.exists() and not inner_path.exists()
    assert unscoped_path.exists() and stage_table().exists() and not outer_path.exists()
