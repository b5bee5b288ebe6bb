"""Join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def is_over_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled but the size estimate is too large. Runs no job."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return 0 <= sql_conf.autoBroadcastJoinThreshold() < estimated_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure a derived lookup table and add a broadcast hint if it fits in ``limit_bytes``.

    Spark checks the size of base tables automatically, but overestimates join results so much
    that it would shuffle the large side unnecessarily.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= limit_bytes else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and Spark does not reshuffle an aggregate for a join on its grouping keys. Adding a
    hash of the keys to the join forces that shuffle. A small lookup table is still broadcast.
    """
    key_hash = F.xxhash64(*on)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Grouping the union replaces a full outer join of the tables' aggregates, using a single
    shuffle with map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
