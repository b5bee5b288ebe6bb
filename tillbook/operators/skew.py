"""Detect data skew, so that jobs pay for skew handling only when a group is too large."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import union_tables

MAX_GROUP_ROWS_SETTING = "spark.tillbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
PARTITION_ROWS_SETTING = "spark.tillbook.partitionRows"
DEFAULT_PARTITION_ROWS = 400_000
# Expected number of sampled rows for a group at the size limit. Sampling fewer than half as many
# would be five standard deviations below the mean.
_SAMPLE_ROWS = 100
# Hot keys are tracked by hash bucket to bound the number of values collected to the driver.
# A small group that shares a bucket with a hot key is treated as hot, which gives the same result.
_NUM_BUCKETS = 1 << 16


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ``size`` of each sampled group and flag those that may be ``hot``.

    The sample only affects the choice of plan. Every row is still processed.
    """
    threshold = get_max_group_rows(rows)
    fraction = 1.0
    if threshold > _SAMPLE_ROWS:
        fraction = _SAMPLE_ROWS / threshold
        threshold = threshold / 2
        rows = rows.select(*keys).sample(fraction, seed=0)
    sizes = rows.groupBy(*keys).agg((F.count("*") / fraction).alias("size"))
    return sizes.withColumn("hot", F.col("size") > threshold)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is near or over the per-task limit. Shuffles very little data."""
    return estimate_group_sizes(rows, keys).filter("hot").count() > 0


def choose_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that bounds rows per task, or ``None`` if Spark's setting suffices.

    Spark's setting does not scale with the input, and adaptive execution coalesces partitions by
    compressed size, which is a fraction of the memory needed to sort them. The count is rounded up
    to full task waves.
    """
    rows_per_partition = int(
        spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    waves = ceil(row_count / (rows_per_partition * parallelism))
    return waves * parallelism if waves > 1 else None


def estimate_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[bool, int | None]:
    """Compute ``has_hot_key`` and ``choose_partition_count`` in one pass over the key columns."""
    is_skewed, row_count = (
        estimate_group_sizes(rows, keys).agg(F.bool_or("hot"), F.sum("size")).first()
    )
    return bool(is_skewed), choose_partition_count(rows.sparkSession, row_count or 0)


def shuffled(rows: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Repartition by ``keys``, letting Spark choose the count unless ``partitions`` is given."""
    return (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )


def repartition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], secondary_keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``keys`` once, for reuse by all steps that group by those keys or a superset.

    Skewed input is returned unchanged, so each step aggregates map-side and shuffles by its own,
    more granular keys. If it is also too large for Spark's configured partition count,
    repartitioning is retried with any ``secondary_keys`` appended.
    """
    is_skewed, partitions = estimate_skew(rows, keys)
    if is_skewed and partitions and secondary_keys:
        return repartition_unless_skewed(rows, [*keys, *secondary_keys])
    return rows if is_skewed else shuffled(rows, keys, partitions)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))


@dataclass(frozen=True)
class SkewSplit:
    """Complete groups that share an execution plan, with their ``choose_partition_count`` result."""

    rows: DataFrame
    hot: bool
    partitions: int | None


@dataclass(frozen=True)
class Groups:
    """Sampled skew statistics: the required partition counts and the hash buckets of hot keys."""

    keys: tuple[str, ...]
    partitions: int | None
    hot_buckets: tuple[int, ...]
    hot_partitions: int | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Estimate skew statistics for ``keys`` in one pass over those columns."""
        is_hot, spark = F.col("hot"), rows.sparkSession
        hot_aggs = F.collect_set(F.when(is_hot, _hash_bucket(keys))), F.sum(
            F.when(is_hot, F.col("size"))
        )
        total_size, hot_buckets, hot_size = (
            estimate_group_sizes(rows, keys).agg(F.sum("size"), *hot_aggs).first()
        )
        partitions, hot_partitions = (
            choose_partition_count(spark, size or 0) for size in (total_size, hot_size)
        )
        return cls(tuple(keys), partitions, tuple(hot_buckets), hot_partitions)

    def parts(self, rows: DataFrame, again: bool = False) -> list[SkewSplit]:
        """Split into regular groups, repartitioned to bound task size, and unshuffled hot groups.

        Each row belongs to exactly one split. Input that fits Spark's configured partition count is
        not split. Set ``again`` for rows derived from earlier splits, to skip a redundant shuffle
        when there are no hot keys.
        """
        if not self.hot_buckets:
            partitioned = rows if again else shuffled(rows, self.keys, self.partitions)
            return [SkewSplit(partitioned, False, self.partitions)]
        if not self.partitions:
            return [SkewSplit(rows, True, None)]
        is_hot = _hash_bucket(self.keys).isin(*self.hot_buckets)
        return [
            SkewSplit(
                shuffled(rows.filter(~is_hot), self.keys, self.partitions),
                False,
                self.partitions,
            ),
            SkewSplit(rows.filter(is_hot), True, self.hot_partitions),
        ]


def aggregate_with_skew_handling(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, which must group by ``keys``, while bounding task size.

    Hot groups, and input that fits Spark's configured partition count, use map-side aggregation.
    """
    group_stats = Groups.of(rows, keys)
    if (group_stats.partitions or 0) <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return aggregate_fn(rows)
    return union_tables(aggregate_fn(split.rows) for split in group_stats.parts(rows))
