"""Job output folders with atomic multi-table commits.

Spark writes each change to a new folder, ``<table>/<write>/<partition>/``. A small manifest,
``_commits/<number>.json``, then lists the folders in each table. Until it is published, readers
see the previous snapshot and an interrupted job has no effect. Nothing is overwritten or deleted.
Each table supports one writer at a time; jobs in the same application may share a folder.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.files import Folder
from tillbook.sources.partitions import Partitioning

# A merge-on-read partition is compacted once it has this many writes.
MAX_WRITES_TO_RESOLVE = 16
# Write options for document tables, whose keys repeat at distances beyond Snappy's window.
DOCUMENT_WRITE_OPTIONS = {"compression": "zstd"}

_WHOLE_TABLE = ""
_WRITE_ID_PATTERN = r".*/([0-9]{10}-[0-9]{3})-[0-9a-f]{8}/"
_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class Table:
    """A table's storage layout and merge semantics.

    With ``key``, appends are upserts that replace earlier writes for that key. With ``combine``,
    that function aggregates the rows, e.g. by summing counts. Otherwise the table is append-only.
    """

    name: str
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    spread_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that the rows belong to."""
        return (
            self.partitioning.folders_of(rows) if self.partitioning else [_WHOLE_TABLE]
        )

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write table data to a new folder."""
        writer.save(path)


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``keys``, using null-safe equality."""
    join_key = F.struct(*keys.columns)
    return rows.join(
        keys.select(join_key.alias("_key")), join_key == F.col("_key"), "left_anti"
    )


class Snapshot:
    """The tables of an output folder as of one commit."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = manifest["tables"]
        # Small metadata values committed atomically with the tables, e.g. a stream's last batch.
        self.notes = manifest["notes"]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self._tables

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[list[str]]:
        """Return the write paths of each partition, oldest first."""
        if not self.has(table):
            raise FileNotFoundError(
                f"nothing has been written to {self._folder.path(table.name)}"
            )
        writes = self._tables[table.name]["partitions"]
        selected_partitions = (
            writes if partitions is None else writes.keys() & set(partitions)
        )
        return [
            [
                self._folder.path(f"{table.name}/{write}/{partition}")
                for write in writes[partition]
            ]
            for partition in sorted(selected_partitions)
        ]

    def unused_writes(self) -> list[str]:
        """List unreferenced folders left by superseded writes and interrupted jobs.

        They are safe to delete once there are no active writers or readers of earlier snapshots.
        """
        unreferenced = []
        for name, entry in self._tables.items():
            referenced = {
                write for writes in entry["partitions"].values() for write in writes
            }
            existing = self._folder.names(name)
            unreferenced += [
                self._folder.path(f"{name}/{write}")
                for write in existing
                if write not in referenced
            ]
        return unreferenced

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        folders = self.folders(table, partitions)
        base_paths = [writes[0] for writes in folders]
        delta_paths = [path for writes in folders for path in writes[1:]]
        if delta_paths and table.key:
            # Rank only the delta writes, which are usually small.
            newest_first = Window.partitionBy(*table.key).orderBy(F.desc("_write"))
            write_id = F.regexp_extract("_metadata.file_path", _WRITE_ID_PATTERN, 1)
            latest_rows = (
                self._load(table, delta_paths)
                .withColumn("_write", write_id)
                .withColumn("_place", F.rank().over(newest_first))
                .filter(F.col("_place") == 1)
                .drop("_write", "_place")
            )
            unchanged_rows = exclude_keys(
                self._load(table, base_paths),
                self._load(table, delta_paths).select(*table.key),
            )
            return unchanged_rows.unionByName(latest_rows)
        rows = self._load(table, base_paths + delta_paths)
        return table.combine(rows) if delta_paths and table.combine else rows

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        if not paths:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self._spark.range(0).select(*null_cols)
        return self._spark.read.schema(schema).format(table.format).load(paths)


class Commit(Snapshot):
    """An in-progress commit. Reads include its own uncommitted changes."""

    def __init__(
        self, spark: SparkSession, folder: Folder, manifest: dict, number: int
    ) -> None:
        super().__init__(spark, folder, manifest)
        self._number = number
        self._write_count = 0

    def new_path(self, name: str) -> str:
        """Generate a unique path relative to the output folder. Paths sort in creation order."""
        self._write_count += 1
        return f"{name}/{self._number:010d}-{self._write_count:03d}-{uuid4().hex[:8]}"

    def append(
        self,
        table: Table,
        rows: DataFrame,
        columns: Sequence[Column | str] = (),
        json_line: Column | None = None,
    ) -> None:
        """Append rows to the table.

        ``columns`` is an optional write-time projection, for output much larger than its input.
        It disables the shuffle, so each task should hold rows from only a few partitions.
        For JSON Lines tables, ``json_line`` is the pre-serialised form of those columns.
        """
        written_partitions = self._write(
            table, table.combine(rows) if table.combine else rows, columns, json_line
        )
        if table.key or table.combine:
            writes = self._tables[table.name]["partitions"]
            to_compact = [
                name
                for name in written_partitions
                if len(writes[name]) >= MAX_WRITES_TO_RESOLVE
            ]
            if to_compact:
                self.replace(table, self.read(table, to_compact))

    def added(self, table: Table) -> DataFrame:
        """Read back the rows that this commit has written to the table."""
        commit_prefix = self._folder.path(f"{table.name}/{self._number:010d}-")
        paths = [path for writes in self.folders(table) for path in writes]
        return self._load(
            table, [path for path in paths if path.startswith(commit_prefix)]
        )

    def append_new(
        self, table: Table, rows: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Append the rows not already in the table, deduplicated by ``key_cols``."""
        self.append(
            table, self.unseen(table, rows, key_cols).dropDuplicates(list(key_cols))
        )

    def unseen(
        self, table: Table, rows: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key is not in the table, checking only their target partitions."""
        if not self.has(table):
            return rows
        return exclude_keys(
            rows, self.read(table, table.partitions_of(rows)).select(*key_cols)
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        written_partitions = self._write(table, rows)
        writes = self._tables[table.name]["partitions"]
        for partition in written_partitions:
            writes[partition] = writes[partition][-1:]

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame,
        columns: Sequence[Column | str] = (),
        json_line: Column | None = None,
    ) -> None:
        """Delete the rows matching ``replacing``, then insert ``rows`` as ``append`` does.

        Only the partitions of ``replacing`` are rewritten, and fully replaced ones are not read.
        """
        if self.has(table):
            affected_partitions = table.partitions_of(replacing)
            partitioning = table.partitioning
            partially_replaced = [
                name
                for name in affected_partitions
                if not (
                    partitioning
                    and partitioning.holds_one_value(name, replacing.columns)
                )
            ]
            unchanged_rows = exclude_keys(
                self.read(table, partially_replaced), replacing
            )
            for partition in affected_partitions:
                self._tables[table.name]["partitions"].pop(partition, None)
            if not columns:
                rows = unchanged_rows.unionByName(rows)
            elif partially_replaced:
                self._write(table, unchanged_rows, unchanged_rows.columns)
        self._write(table, rows, columns, json_line)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        columns: Sequence[Column | str] = (),
        json_line: Column | None = None,
    ) -> list[str]:
        """Write the rows, record the write in the manifest, and return the partitions written."""
        partition_cols = [table.partitioning.name] if table.partitioning else []
        sorted_rows = _repartition_and_sort(table, rows, shuffle=not columns)
        rows = sorted_rows.select(*(columns or rows.columns), *partition_cols)

        path = self.new_path(table.name)
        if json_line is None:
            writer = rows.write.format(table.format)
        else:
            writer = sorted_rows.select(
                json_line.alias("line"), *partition_cols
            ).write.format("text")
        writer = writer.options(**table.options).partitionBy(*partition_cols)
        table.save(self._spark, writer, self._folder.path(path))

        entry = self._tables.setdefault(table.name, {"partitions": {}})
        entry["schema"] = rows.drop(*partition_cols).schema.jsonValue()
        written_partitions = (
            self._folder.names(path) if partition_cols else [_WHOLE_TABLE]
        )
        for partition in written_partitions:
            if json_line is not None:
                self._folder.change_extension(
                    f"{path}/{partition}", "txt", table.format
                )
            entry["partitions"].setdefault(partition, []).append(
                path.rpartition("/")[2]
            )
        return written_partitions


def _repartition_and_sort(table: Table, rows: DataFrame, shuffle: bool) -> DataFrame:
    """Optionally rebalance to one file per small partition and several per large one, then sort."""
    if table.partitioning is None:
        return rows.sortWithinPartitions(*table.sort_by) if table.sort_by else rows
    partition_col = table.partitioning.name
    rows = rows.withColumn(partition_col, table.partitioning.value())
    rebalanced = (
        rows.hint("rebalance", partition_col, *table.spread_by) if shuffle else rows
    )
    return rebalanced.sortWithinPartitions(partition_col, *table.sort_by)


class OutputFolder:
    """The folder that a job writes its tables to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        commits = self._folder.names("_commits")
        self._last_seen = int(commits[-1].removesuffix(".json")) if commits else 0

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry in the folder."""
        return self._folder.path(name)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which is isolated from later commits."""
        return Snapshot(self.spark, self._folder, self._latest()[1])

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's changes atomically on exit. Nothing is committed if it raises."""
        number, before = self._latest()
        after = deepcopy(before)
        yield Commit(self.spark, self._folder, after, number + 1)
        with _PUBLISH_LOCK:
            number, manifest = self._latest()
            for section in manifest:
                _apply_manifest_changes(
                    before[section], after[section], manifest[section]
                )
            self._folder.publish_text(_manifest_name(number + 1), json.dumps(manifest))

    def _latest(self) -> tuple[int, dict]:
        number = self._last_seen
        while self._folder.exists(_manifest_name(number + 1)):
            number += 1
        self._last_seen = number
        if number == 0:
            return number, {"tables": {}, "notes": {}}
        return number, json.loads(self._folder.read_text(_manifest_name(number)))


class WriteConflict(RuntimeError):
    """Another job changed a table while this one was writing to it."""


def _apply_manifest_changes(before: dict, after: dict, latest: dict) -> None:
    """Apply a commit's changed entries to the latest manifest, raising on a write conflict."""
    for name, entry in after.items():
        if entry != before.get(name):
            if latest.get(name) != before.get(name):
                raise WriteConflict(
                    f"{name} was changed by another job; run this one again"
                )
            latest[name] = entry


def _manifest_name(number: int) -> str:
    return f"_commits/{number:010d}.json"
