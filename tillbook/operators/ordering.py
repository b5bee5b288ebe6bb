"""Skew-tolerant window operations: row numbers, running sums, lag and lead.

A window sends each group to a single task. That is the cheapest plan for small groups, but does not
scale when one group holds a third of the table, so group sizes are estimated first. If a group is
too large, the rows are range-partitioned into slices, the window runs within each slice, and the
results are combined with carry-over values from the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null
from tillbook.operators.skew import estimate_skew
from tillbook.sources.scratch import checkpoint, staged

_SLICE = "_slice"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _repartition_by_range(
    df: DataFrame, columns: Sequence[str], partitions: int | None = None
) -> DataFrame:
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartitionByRange(partitions, *columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group by ``order``, ascending, nulls first."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_skewed: bool | None = None,
        partitions: int | None = None,
    ) -> "OrderedGroups":
        """Create ordered groups. Pass ``is_skewed`` and ``partitions`` to skip skew estimation."""
        needs_slicing, partitions = (
            estimate_skew(df, keys) if is_skewed is None else (is_skewed, partitions)
        )
        if needs_slicing:
            # Range bounds are sampled, so checkpoint to keep the slices stable across both reads.
            range_partitioned = _repartition_by_range(df, [*keys, *order], partitions)
            df = checkpoint(
                range_partitioned.withColumn(_SLICE, F.spark_partition_id())
            )
            if partitions:
                # Otherwise the window would shuffle back to Spark's configured partition count.
                df = df.repartitionById(partitions, _SLICE)
        return cls(df, tuple(keys), tuple(order), needs_slicing)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self._rows.drop(_SLICE)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the per-group running sum of a non-null value, including the current row."""
        start = Window.unboundedPreceding
        return self._add(
            name,
            within=lambda window: F.sum(value).over(window.rowsBetween(start, 0)),
            per_slice=F.sum(value),
            across=lambda slice_sum, window: F.sum(slice_sum).over(
                window.rowsBetween(start, -1)
            ),
            combine=lambda local_sum, offset: local_sum + zero_if_null(offset),
        )

    def previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's ``columns``; null for a group's first row."""
        return self._neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def following(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the next row's ``columns``; null for a group's last row."""
        return self._neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def _neighbour(
        self,
        name: str,
        value: Column,
        shift_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        return self._add(
            name,
            within=lambda window: shift_fn(value).over(window),
            per_slice=boundary_agg(value, F.struct(*self._order)),
            across=lambda boundary_value, window: shift_fn(boundary_value).over(window),
            combine=F.coalesce,
        )

    def _add(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        per_slice: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        partition_keys = [*self._keys, _SLICE] if self._sliced else self._keys
        df = self._rows.withColumn(
            name, within(Window.partitionBy(*partition_keys).orderBy(*self._order))
        )
        if not self._sliced:
            return replace(self, _rows=df)

        cross_slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_over = (
            self._rows.groupBy(*partition_keys)
            .agg(per_slice.alias("_summary"))
            .select(
                F.struct(*partition_keys).alias("_part"),
                across(F.col("_summary"), cross_slice_window).alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        # Only one group can span a slice boundary, so the broadcast has at most one row per slice.
        joined = df.withColumn("_part", F.struct(*partition_keys)).join(
            F.broadcast(carry_over), "_part", "left"
        )
        combined = joined.withColumn(name, combine(F.col(name), F.col("_carried")))
        return replace(self, _rows=combined.drop("_part", "_carried"))


def with_sequence_number(
    df: DataFrame,
    name: str,
    after: int,
    order: Sequence[str] = (),
    materialize_fn: Callable[[DataFrame], DataFrame] = staged,
) -> DataFrame:
    """Number all rows consecutively from ``after + 1``, by ``order`` or in their existing order.

    Each partition numbers its rows locally and adds an offset for the preceding partitions, so no
    task processes more than its own partition and only one count per partition is collected.
    ``materialize_fn`` materializes the rows before they are counted.
    """
    if order:
        df = _repartition_by_range(df, order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    indexed = materialize_fn(
        df.withColumns({_SLICE: F.spark_partition_id(), name: local_index})
    )

    partition_sizes = dict(indexed.groupBy(_SLICE).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    # Pass the offsets as one string, because a list literal costs one JVM call per element.
    offsets_csv = ",".join(
        str(offset) for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    offset = F.split(F.lit(offsets_csv), ",").cast("array<bigint>")[F.col(_SLICE)]
    return indexed.withColumn(name, offset + F.col(name)).drop(_SLICE)
