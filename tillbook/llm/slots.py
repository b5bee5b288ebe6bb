"""Computes one period of an earliest-deadline-first schedule, for any length and source count.

Sources of equal weight share release times and deadlines, so they are grouped and scheduled
round-robin: in a group of m sources, turn t is block t // m of source t % m. A period of p slots
has fewer than sqrt(2p) distinct weights, regardless of the number of sources.

The period is split into spans, which are processed in two parallel passes. The first simulates each
span assuming no backlog from earlier spans. Backlogged blocks are eligible for any slot in the
span, so they only displace the lowest-priority blocks scheduled there. This gives the exact state
at each span boundary, from which the second pass allocates the same slots as a sequential scan.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.scratch import staged

# A boundary state holds one counter per group, so span length scales with the number of groups.
SPAN_PER_GROUP = 4096
# States are collected to the driver, so spans also grow to keep the total counters within this cap.
_MAX_STATE_NUMBERS = 1 << 20
_RUNS_PER_BATCH = 1 << 16
_RUN_COLUMNS = ("weight", "turn", "slot", "length")

# (weight, number of sources with that weight) pairs.
Groups = Sequence[tuple[int, int]]


def compute_period(groups: Groups) -> int:
    """Return the number of slots after which the schedule repeats."""
    return sum(weight * count for weight, count in groups)


def build_slot_table(
    spark: SparkSession, groups: Groups, span_per_group: int = SPAN_PER_GROUP
) -> DataFrame:
    """Map each (``weight``, ``turn``) to its ``period_slot``. Ties go to the earlier group."""
    span = max(span_per_group, compute_period(groups) // _MAX_STATE_NUMBERS + 1) * max(
        len(groups), 1
    )
    starts = range(0, max(compute_period(groups), 1), span)
    states = [[0] * len(groups)]
    if len(starts) > 1:
        simulated_states = spark.range(0, starts[-1], span).mapInArrow(
            partial(_simulate_spans_independently, groups, span),
            "stop bigint, done array<bigint>",
        )
        for stop, turn_counts in sorted(simulated_states.collect()):
            states.append(_compute_end_state(groups, stop, states[-1], turn_counts))

    boundaries = pa.table(
        {"start": starts, "done": pa.array(states, pa.list_(pa.int64()))}
    )
    num_partitions = min(len(starts), spark.sparkContext.defaultParallelism)
    runs = (
        spark.createDataFrame(boundaries)
        .repartition(num_partitions)
        .mapInArrow(
            partial(_allocate_span_slots, groups, span),
            ", ".join(f"{name} bigint" for name in _RUN_COLUMNS),
        )
    )
    exploded = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    # Materialize the result, or Spark would estimate its size from the boundaries and broadcast it.
    return staged(
        exploded.selectExpr(
            "weight", "turn + step AS turn", "slot + step AS period_slot"
        )
    )


def _allocate_slots(
    groups: Groups, turn_counts: list[int], slot: int, stop: int
) -> Iterator[tuple]:
    """Yield runs of allocated slots up to ``stop``, updating ``turn_counts`` in place."""
    period = compute_period(groups)
    release_times = (
        turns // count * period // weight
        for turns, (weight, count) in zip(turn_counts, groups)
    )
    waiting = sorted((release_time, i) for i, release_time in enumerate(release_times))
    ready = []
    while slot < stop:
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            weight, count = groups[i]
            heapq.heappush(
                ready, (-(-(turn_counts[i] // count + 1) * period // weight), i)
            )
        run_end = min(waiting[0][0], stop) if waiting else stop
        if ready:
            _, i = ready[0]
            weight, count = groups[i]
            run_end = min(run_end, slot + count - turn_counts[i] % count)
            yield weight, turn_counts[i], slot, run_end - slot
            turn_counts[i] += run_end - slot
            if turn_counts[i] % count == 0:
                heapq.heappop(ready)
                heapq.heappush(waiting, (turn_counts[i] // count * period // weight, i))
        slot = run_end


def _simulate_spans_independently(
    groups: Groups, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    period = compute_period(groups)
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        turn_counts = [count * -(-start * weight // period) for weight, count in groups]
        for _ in _allocate_slots(groups, turn_counts, start, start + span):
            pass
        yield pa.record_batch({"stop": [start + span], "done": [turn_counts]})


def _compute_end_state(
    groups: Groups, stop: int, start_state: list[int], simulated_state: list[int]
) -> list[int]:
    """Compute a span's final turn counts from its start state and its no-backlog simulation."""
    period = compute_period(groups)
    blocks_due = [stop * weight // period for weight, _ in groups]
    deadlines = [
        (-(-(blocks_due[i] + 1) * period // weight), i)
        for i, (weight, _) in enumerate(groups)
    ]
    turn_counts = list(simulated_state)
    excess = sum(simulated_state) - stop
    for _, i in sorted(deadlines, reverse=True):
        displaced = min(
            excess, turn_counts[i] - max(start_state[i], blocks_due[i] * groups[i][1])
        )
        turn_counts[i] -= displaced
        excess -= displaced
    return turn_counts


def _allocate_span_slots(
    groups: Groups, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    period = compute_period(groups)
    for boundary in (boundary for batch in batches for boundary in batch.to_pylist()):
        runs = _allocate_slots(
            groups,
            boundary["done"],
            boundary["start"],
            min(boundary["start"] + span, period),
        )
        while rows := list(islice(runs, _RUNS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), names=_RUN_COLUMNS)
