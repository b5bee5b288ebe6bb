"""Interleave the sources of a corpus to target weights using proportionate-fair scheduling.

Each source's documents are shuffled and split into equal-sized blocks. For a source with share w,
block k (zero-based) is released in slot floor(k / w) and is due before slot ceil((k + 1) / w).
Each slot is assigned to the released block with the earliest deadline. After any number of slots,
every source deviates from its share by less than one block (Baruah et al., "Proportionate
progress", 1996).

With integer weights the schedule is periodic, and the period is the sum of the weights. One period
is computed from the weights alone, and Spark assigns every block with a join and a multiplication.
A weight table has no limit on the number or size of its weights; the ``slots`` module distributes
the computation of its period across tasks.
"""

import heapq
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor, gcd
from operator import sub

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.rows import get_shuffle_partitions
from tillbook.llm.slots import compute_period, build_slot_table
from tillbook.operators.ordering import with_sequence_number
from tillbook.sources.scratch import staged

BLOCK_CHARS = 4096
MAX_PERIOD = 1 << 16
# Key for the fallback weight shared by all unlisted sources, including the null source.
OTHER_SOURCES = None
_SLICES_PER_PARTITION = 8
_SAMPLE_KEY_BITS = 62

NamedWeights = Mapping[str | None, int]
Weights = NamedWeights | DataFrame


def compute_capped_weights(
    documents: DataFrame, max_share: float = 0.15, min_retention: float = 0.25
) -> DataFrame:
    """Return the character count per ``source`` as ``weight``, capped by ``compute_source_cap``.

    Mixing with these weights downsamples dominant sources and keeps the others in full. Every
    source gets its own positive weight, including the null source and those with only empty texts.
    """
    if not (0 < max_share <= 1 and 0 < min_retention <= 1):
        raise ValueError("max_share and min_kept must be above 0, and 1 at most")
    sizes = staged(
        documents.groupBy(_source_column()).agg(F.sum(_text_length()).alias("size"))
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    top_sizes = [
        row.size for row in sizes.orderBy(F.desc("size")).take(ceil(1 / max_share))
    ]
    cap = F.lit(compute_source_cap(top_sizes, total, max_share, min_retention))
    return sizes.select(
        "source", F.greatest(F.least("size", cap), F.lit(1)).alias("weight")
    )


def compute_source_cap(
    top_sizes: Sequence[int], total: int, max_share: float, min_retention: float
) -> int:
    """Compute the per-source size cap from ``top_sizes`` (descending) and the corpus ``total``.

    The cap is the highest value at which no source exceeds ``max_share`` of the mixture, provided
    that it retains ``min_retention`` of the corpus. With too few sources no cap satisfies the
    limit, and with tiny sources it could require dropping almost all data. The limit is therefore
    relaxed proportionally when it would retain less, and nothing is dropped when it would retain
    half of ``min_retention`` or less. The cap varies continuously with the sizes.
    """
    if not total:
        return 0
    share = Fraction(str(max_share))
    tail_sums = accumulate(top_sizes, sub, initial=total)
    # If the first n sources have exactly their share, the rest are 1 - n * share of the mixture.
    mixture_size = min(
        tail / (1 - n * share) for n, tail in enumerate(tail_sums) if n * share < 1
    )
    cap_strength = min(
        max(2 * mixture_size / (total * Fraction(str(min_retention))) - 1, 0), 1
    )
    return floor(
        cap_strength * share * mixture_size + (1 - cap_strength) * top_sizes[0]
    )


def schedule_sources(
    documents: DataFrame,
    weights: Weights,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (``doc_id``, ``source``, ``text``) a position in the mixture.

    Returns ``doc_id``, ``source``, ``n_chars``, the random sample key ``draw`` that orders a
    source's documents, the document's ``start`` character offset within its source, the ``block``
    containing that offset, the block's ``release``, ``deadline`` and ``slot``, and a ``selected``
    flag. Documents are never split, so a long one also consumes the following blocks of its source
    and can add its length to the source's deviation from its share, measured in characters.

    If ``weights`` is a mapping, its values are integers that sum to at most ``MAX_PERIOD`` after
    division by their GCD. The mixture ends at the first slot whose source is exhausted, so a
    weighted source with no documents ends it at that source's first slot. Deadline ties are broken
    by source name.

    If ``weights`` is a table (``source``, ``weight``), there is no such limit and null is an
    ordinary source. Weights are character budgets: a source contributes up to that many
    characters, rounded up to whole blocks. Documents entirely within those blocks are selected,
    and duplicate rows are selected together or not at all. Deadline ties go to the source with
    fewer blocks, then by name.

    Null text has zero length. A source with zero weight, or with no weight and no
    ``OTHER_SOURCES`` fallback, gets nulls and is not selected. Duplicate rows and null ids are
    treated like any other. Empty input returns no rows, and other columns are ignored. The result
    is deterministic for a given ``seed``, regardless of partitioning.
    """
    schedule_columns = (
        "draw",
        "start",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
    )
    drawn = staged(_assign_sample_keys(documents, F.struct("doc_id"), seed))
    scheduled = _build_schedule(drawn, weights, block_chars)
    return scheduled.select("row.doc_id", "source", "n_chars", *schedule_columns)


def filter_selected_rows(
    documents: DataFrame, schedule: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the rows, with all columns, selected by ``schedule_sources`` with the same seed.

    Each source is selected up to a sample key cutoff, so the join needs only one row per
    downsampled source. Texts are not shuffled or sorted into mixture order. Duplicate rows are all
    dropped if any one of them is.
    """
    unselected_by_source = schedule.filter(~F.col("selected")).groupBy(
        F.col("source").alias("thinned")
    )
    cutoffs = staged(unselected_by_source.agg(F.min("draw").alias("cut")))
    is_excluded = F.col("source").eqNullSafe(F.col("thinned")) & (
        F.col("draw") >= F.col("cut")
    )
    return (
        _assign_sample_keys(documents, F.struct("*"), seed)
        .join(cutoffs, is_excluded, "left_anti")
        .select("row.*")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_sources`` selects, with all columns, in mixture order."""
    scheduled = _build_schedule(
        _assign_sample_keys(documents, F.struct("*"), seed), weights, block_chars
    )
    return scheduled.filter("selected").orderBy("slot", "start", "draw").select("row.*")


def assign_period_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return each positive weight's slots in one period of an earliest-deadline-first schedule."""
    period = sum(weights)
    slots = [[] for _ in weights]
    waiting = [(0, stream) for stream in range(len(weights))]
    released = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, stream = heapq.heappop(waiting)
            deadline = -(-(len(slots[stream]) + 1) * period // weights[stream])
            heapq.heappush(released, (deadline, stream))
        _, stream = heapq.heappop(released)
        slots[stream].append(slot)
        heapq.heappush(
            waiting, (len(slots[stream]) * period // weights[stream], stream)
        )
    return slots


class _PeriodSchedule:
    """One period of the schedule. Each source with a positive weight gets a stream index."""

    def __init__(self, weights: NamedWeights) -> None:
        if min(weights.values(), default=0) < 0 or not any(weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")
        sorted_sources = sorted(
            weights, key=lambda source: (source is OTHER_SOURCES, source)
        )
        active_sources = [source for source in sorted_sources if weights[source]]
        self._streams = dict.fromkeys(weights) | {
            name: n for n, name in enumerate(active_sources)
        }
        divisor = gcd(*weights.values())
        self.weights = [weights[source] // divisor for source in active_sources]
        self.period = sum(self.weights)
        if self.period > MAX_PERIOD:
            raise ValueError(
                f"the weights must sum to {MAX_PERIOD} at most, once reduced"
            )
        self.slots = assign_period_slots(self.weights)

    def stream_of(self, source: Column) -> Column:
        """Return the stream index of a source, or null if it has no weight."""
        names = [name for name in self._streams if name is not OTHER_SOURCES]
        streams = [self._streams.get(name) for name in (OTHER_SOURCES, *names)]
        position = F.array_position(F.lit(names).cast("array<string>"), source)
        return F.lit(streams).cast("array<int>")[F.coalesce(position, F.lit(0))]

    def slot_of(self, stream: int, block: int) -> int:
        """Return the slot of a stream's block, in any period."""
        periods, position = divmod(block, self.weights[stream])
        return periods * self.period + self.slots[stream][position]


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _text_length() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)).cast("bigint")


def _assign_sample_keys(documents: DataFrame, row: Column, seed: int) -> DataFrame:
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_KEY_BITS
    )
    return documents.select(row, _source_column(), _text_length(), sample_key).toDF(
        "row", "source", "n_chars", "draw"
    )


def _build_schedule(drawn: DataFrame, weights: Weights, block_chars: int) -> DataFrame:
    if block_chars < 1:
        raise ValueError("block_chars must be at least 1")
    schedule_fn = (
        _schedule_by_weight_table
        if isinstance(weights, DataFrame)
        else _schedule_by_named_weights
    )
    return schedule_fn(drawn, weights, block_chars)


def _schedule_by_named_weights(
    drawn: DataFrame, weights: NamedWeights, block_chars: int
) -> DataFrame:
    schedule = _PeriodSchedule(weights)
    drawn, cells = _assign_cells(drawn, schedule.stream_of(F.col("source")))
    sizes = dict(cells.groupBy("stream").agg(F.sum("n_chars")).collect())
    block_counts = [
        -(-sizes.get(stream, 0) // block_chars)
        for stream in range(len(schedule.weights))
    ]
    end_slot = min(
        schedule.slot_of(stream, count) for stream, count in enumerate(block_counts)
    )

    slots = [slot for stream_slots in schedule.slots for slot in stream_slots]
    slot_table = pa.table({"turn": range(schedule.period), "period_slot": slots})
    stream_offset = F.get(
        F.lit(list(accumulate(schedule.weights, initial=0))), "stream"
    )
    assignments = (
        _with_start_offsets(drawn, cells)
        .withColumn("weight", F.get(F.lit(schedule.weights), "stream"))
        .withColumn("block", F.expr(f"start div {block_chars}"))
        .withColumn("turn", stream_offset + F.col("block") % F.col("weight"))
        # Safe to broadcast: one row per slot in a period, so at most MAX_PERIOD rows.
        .join(
            F.broadcast(drawn.sparkSession.createDataFrame(slot_table)), "turn", "left"
        )
    )
    scheduled = _with_release_and_deadline(assignments, schedule.period)
    return scheduled.withColumn(
        "selected", F.coalesce(F.col("slot") < end_slot, F.lit(False))
    )


def _schedule_by_weight_table(
    drawn: DataFrame, weights: DataFrame, block_chars: int
) -> DataFrame:
    """Weight each source by the blocks it contributes, so the mixture is exactly one period."""
    # Wrap the source in a struct to make the join key null-safe.
    stream = F.struct(_source_column())
    drawn, cells = _assign_cells(drawn, stream)
    weights = weights.groupBy(stream.alias("stream")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = cells.groupBy("stream").agg(F.sum("n_chars").alias("size"))
    streams = _with_block_counts(
        sizes.join(weights.filter("weight > 0"), "stream"), block_chars
    )
    streams = with_sequence_number(streams, "number", 0, order=["weight", "stream"])
    weight_groups = streams.groupBy("weight").agg(
        F.count("*").alias("peers"), F.min("number").alias("low")
    )
    weight_counts = sorted(
        map(tuple, weight_groups.select("weight", "peers").collect())
    )
    assignments = (
        _with_start_offsets(
            drawn, cells.join(streams.join(weight_groups, "weight"), "stream")
        )
        # Clamp so that an empty text at the very end of its source stays in the last block.
        .withColumn("block", F.expr(f"least(start div {block_chars}, blocks - 1)"))
        .withColumn("turn", F.expr("block % weight * peers + number - low"))
        .withColumn(
            "selected", F.expr(f"coalesce(end <= weight * {block_chars}, false)")
        )
        .join(
            build_slot_table(drawn.sparkSession, weight_counts),
            ["weight", "turn"],
            "left",
        )
    )
    return _with_release_and_deadline(assignments, compute_period(weight_counts))


def _with_block_counts(streams: DataFrame, block_chars: int) -> DataFrame:
    """Return each stream's total ``blocks``, with the number in the mixture as its ``weight``."""

    def count_blocks(chars_expr: str) -> Column:
        return F.expr(
            f"greatest(({chars_expr} + {block_chars - 1}) div {block_chars}, 1)"
        )

    selected_blocks = count_blocks("least(size, ceil(weight))").alias("weight")
    return streams.select(
        "stream", count_blocks("size").alias("blocks"), selected_blocks
    )


def _with_release_and_deadline(assignments: DataFrame, period: int) -> DataFrame:
    # Use a decimal because a block index times a long period can overflow 64 bits.
    decimal_period = f"CAST({period} AS DECIMAL(18))"
    return (
        assignments.withColumn(
            "release", F.expr(f"block * {decimal_period} div weight")
        )
        .withColumn(
            "deadline",
            F.expr(f"((block + 1) * {decimal_period} + weight - 1) div weight"),
        )
        .withColumn("slot", F.expr(f"(block div weight) * {period} + period_slot"))
    )


def _assign_cells(drawn: DataFrame, stream: Column) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``stream`` and ``cell`` added, and the character total per cell.

    A cell is a range of sample keys. The keys are uniform, so equal-width ranges split even a
    dominant source evenly.
    """
    num_cells = get_shuffle_partitions(drawn) * _SLICES_PER_PARTITION
    cell_width = (1 << _SAMPLE_KEY_BITS) // num_cells + 1
    drawn = drawn.withColumns(
        {"stream": stream, "cell": F.expr(f"draw div {cell_width}")}
    )
    stream_rows = drawn.filter(F.col("stream").isNotNull())
    return drawn, staged(
        stream_rows.groupBy("stream", "cell").agg(F.sum("n_chars").alias("n_chars"))
    )


def _with_start_offsets(drawn: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each row's ``start`` and ``end`` offsets in its stream, and its cell's columns.

    Rows with the same sample key share an ``end``. Each offset is a running sum within the cell
    plus the total of the preceding cells.
    """

    def sum_preceding(partition_by: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("n_chars").over(window) - F.col("n_chars")

    cell_keys = ["stream", "cell"]
    cell_offsets = cells.withColumn(
        "cell_start", sum_preceding(["stream"], "cell")
    ).drop("n_chars")
    sum_with_ties = F.sum("n_chars").over(Window.partitionBy(cell_keys).orderBy("draw"))
    local_offsets = {"start": sum_preceding(cell_keys, "draw"), "end": sum_with_ties}
    joined = drawn.withColumns(local_offsets).join(cell_offsets, cell_keys, "left")
    return joined.withColumns(
        {name: F.col("cell_start") + F.col(name) for name in local_offsets}
    )
