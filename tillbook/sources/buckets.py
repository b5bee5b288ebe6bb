"""Bucketed tables, which let Spark group rows without a shuffle.

Spark only reads bucketing metadata from its catalog, so the files are registered as external
tables. Any session can register them again, and dropping such a table leaves its files intact.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.output import Snapshot, Table


@dataclass(frozen=True)
class BucketedTable(Table):
    """An append-only table bucketed by the ``spread_by`` columns into ``buckets`` buckets."""

    buckets: int = 1

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed files to a new folder, with the bucket ID in each file name."""
        temp_table = f"tillbook_write_{uuid4().hex}"
        bucketed_writer = writer.bucketBy(self.buckets, *self.spread_by).sortBy(
            *self.sort_by
        )
        bucketed_writer.saveAsTable(temp_table, path=path)
        spark.sql(f"DROP TABLE {temp_table}")

    def read(
        self, snapshot: Snapshot, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the same rows as ``Snapshot.read``, with the bucketing visible to the planner."""
        empty_df = snapshot.read(self, partitions=[])
        paths = [
            path for writes in snapshot.folders(self, partitions) for path in writes
        ]
        if not paths:
            return empty_df
        spark = empty_df.sparkSession
        root = paths[0].rsplit("/", 2)[0]
        table_ddl = (
            f"({empty_df.schema.toDDL()}, folder STRING) USING {self.format} "
            f"PARTITIONED BY (folder) CLUSTERED BY ({', '.join(self.spread_by)}) "
            f"INTO {self.buckets} BUCKETS LOCATION {_quote_literal(root)}"
        )
        table_name = f"tillbook_{self.name}_{_digest(table_ddl)}"
        partition_specs = (
            f"PARTITION (folder = '{_digest(path)}') LOCATION {_quote_literal(path)}"
            for path in paths
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

        df = (
            spark.table(table_name)
            .filter(F.col("folder").isin(*map(_digest, paths)))
            .drop("folder")
        )
        # A union loses the output partitioning if its columns are table-qualified. Aliasing drops
        # the qualifier, and the metadata stops the optimiser from removing the aliases.
        bucket_aliases = {
            name: F.col(name).alias(name, metadata={"bucketed": True})
            for name in self.spread_by
        }
        return df.select(*(bucket_aliases.get(name, name) for name in df.columns))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:20]


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
