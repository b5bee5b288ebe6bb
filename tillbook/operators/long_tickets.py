"""Slice tickets that are too large for one task, e.g. from a till with a stuck counter.

About one line in every few thousand is chosen as a range boundary by hashing its key. Lines between
two boundaries are sorted and aggregated together, and concatenating the slices gives the sorted
ticket. No size estimate is needed up front, and a typical ticket has no boundary and is one slice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import join_lookup
from tillbook.operators.lines import LINE_KEY

SLICE_LINES = 5_000


def with_slices(lines: DataFrame, scans: DataFrame) -> DataFrame:
    """Add ``slice`` to lines built from ``scans``. It increases with ``LINE_KEY`` per ticket."""
    line_key = F.struct(*LINE_KEY)
    is_boundary = F.pmod(F.xxhash64(*TICKET_KEY, line_key), SLICE_LINES) == 0
    boundaries = (
        scans.filter(is_boundary)
        .groupBy(*TICKET_KEY)
        .agg(F.collect_set(line_key).alias("borders"))
    )
    slice_index = F.array_size(
        F.filter("borders", lambda boundary: boundary <= line_key)
    )
    return (
        join_lookup(lines, boundaries, TICKET_KEY)
        .withColumn("slice", zero_if_null(slice_index))
        .drop("borders")
    )


def concat_slices(column_name: str) -> Column:
    """Return an aggregate that concatenates a ticket's per-slice arrays in slice order."""
    return F.flatten(
        F.sort_array(F.collect_list(F.struct("slice", column_name)))[column_name]
    )
