"""Exact substring deduplication across documents, using a depth-limited suffix sort.

A window is the first ``length`` bytes of a suffix. Sorting suffixes to that depth makes equal
windows adjacent (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022, use
a full sort). Shuffling every suffix would move fifty times the corpus size, so instead:

1. Group consecutive windows with the same anchor into runs. Shuffle only a short tag per anchor to
   find the runs that share an anchor with another document. Only these can contain duplicates.
2. Partition the bytes of those runs into buckets by anchor, which co-locates equal windows.
   Radix-sort each bucket and, in each group of equal windows, keep those with the lowest ``doc_id``.
3. Join the other windows back to their documents and remove them.

A hot anchor, such as one in a footer on every third page, would skew its bucket. Hot anchors bypass
the filter in step 1. In step 2 each task resolves the copies it sees locally, and partitions the
remaining windows individually by their full content. A copy within one text becomes a
back-reference (the ``echo`` column): it stores only the distance to the original and inherits the
original's result in step 3. A task therefore shuffles the bytes of each hot run once, however often
it occurs. Hashes are used only for routing; equality is always decided by comparing bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    to_binary_array,
    run_start_mask,
    chunks,
    flatten_binary_column,
    sizes_to_offsets,
    concat_ranges,
    value_lengths,
    to_utf8_bytes,
)
from tillbook.llm.parcels import FAN_OUT, PAYLOAD_SCHEMA, BucketPartitioner
from tillbook.llm.rows import doc_id, get_shuffle_partitions
from tillbook.llm.suffixes import Suffixes, mix_bits

_PASSAGE_WINDOWS = 1 << 17
_RUN_WINDOWS = 64
_BYTES_PER_SHUFFLE_BATCH = 1 << 22
# Each bucket is sorted in this many sub-buckets, one at a time, to bound memory usage.
_NUM_SUB_BUCKETS = 16
_MAX_HOT_ANCHORS = 1 << 20
# An anchor right at the hot threshold appears in the sample about twice this many times.
_HOT_ANCHOR_SAMPLE_HITS = 8
_HOT_TAG = 0
_UNSEEN = -1

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    documents: DataFrame,
    length: int = 50,
    bucket_bytes: int = 1 << 24,
    crowded_share: float = 1 / _NUM_SUB_BUCKETS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a lower id.

    ``documents`` has ``doc_id`` and ``text``. Substrings are matched against the original input and
    never cross document boundaries. The result has ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as byte offsets (``start``, ``end``), the ``kept`` bytes, and those bytes decoded as
    ``text``, where any partially removed character becomes a replacement character.

    Null text is treated as empty, and texts are never truncated. Duplicates within one document, or
    between rows with the same id, are preserved. Each input row produces one output row; rows with
    a null id are excluded from matching. Empty input returns no rows, and other columns are
    ignored. ``bucket_bytes`` (text bytes per bucket), ``crowded_share`` (the fraction of a bucket
    at which an anchor is hot) and ``fan_out`` (see ``parcels``) affect performance, not the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = documents.select(doc_id(), to_utf8_bytes("text").alias("text"))
    passages = _passages(texts, length)
    plan = _plan_partitions(passages, length, bucket_bytes, crowded_share, fan_out)

    tags = passages.mapInArrow(partial(_partition_tags, plan), PAYLOAD_SCHEMA)
    candidates = _filter_and_merge_runs(
        tags, plan.buckets, _filter_shared_runs, ["doc_id"]
    )

    runs = (
        _join_ranges_to_texts(texts, candidates, "inner", "start", "windows")
        # Sort deterministically so that a retried task resolves the same copies.
        .sortWithinPartitions("doc_id", "digest").mapInArrow(
            partial(_partition_runs, plan), PAYLOAD_SCHEMA
        )
    )
    key_columns = ["doc_id", "digest", "echo"]
    repeats = _filter_and_merge_runs(
        runs, plan.buckets, partial(_find_repeats_by_sub_bucket, length), key_columns
    )

    return (
        _join_ranges_to_texts(
            texts, repeats, "left", "start", "windows", "digest", "echo"
        )
        .mapInArrow(
            partial(_remove_repeated_spans, length),
            "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
            "kept binary",
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


@dataclass(frozen=True)
class _PartitionPlan:
    length: int
    buckets: BucketPartitioner
    crowded: Broadcast

    def is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the hot anchors."""
        hot_anchors = self.crowded.value
        if not len(hot_anchors):
            return np.zeros(len(anchors), bool)
        return (
            hot_anchors.take(np.searchsorted(hot_anchors, anchors), mode="clip")
            == anchors
        )


def _plan_partitions(
    passages: DataFrame,
    length: int,
    bucket_bytes: int,
    crowded_share: float,
    fan_out: int,
) -> _PartitionPlan:
    """Choose the bucket count and detect hot anchors by sampling. The broadcast is at most 8 MB."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", _PASSAGE_WINDOWS):
            runs = _Runs(chunk, length)
            doc_ids = runs.places(runs.begins, runs.windows)["doc_id"]
            _, unique_indices = np.unique(
                runs.anchors + mix_bits(doc_ids), return_index=True
            )
            yield pa.record_batch(
                {"anchor": runs.anchors[unique_indices].view(np.int64)}
            )

    total_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(passages)
    partitioner = BucketPartitioner(
        n_partitions * (total_bytes // (bucket_bytes * n_partitions) + 1), fan_out
    )
    # A run is about a quarter of a window long.
    estimated_runs = 4 * total_bytes / length
    hot_threshold = max(
        estimated_runs * crowded_share / partitioner.count,
        estimated_runs / _MAX_HOT_ANCHORS,
        2,
    )
    hot_anchors = (
        passages.sample(min(2 * _HOT_ANCHOR_SAMPLE_HITS / hot_threshold, 1.0), seed=0)
        .mapInArrow(extract_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= min(_HOT_ANCHOR_SAMPLE_HITS, hot_threshold))
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
    )
    sorted_anchors = np.sort(hot_anchors.to_numpy().view(np.uint64))
    return _PartitionPlan(
        length,
        partitioner,
        passages.sparkSession.sparkContext.broadcast(sorted_anchors),
    )


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size passages that overlap so each window is in exactly one."""
    last_start = F.octet_length("text") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_WINDOWS))
    )
    passage = F.substring("text", F.col("start") + 1, _PASSAGE_WINDOWS + length - 1)
    return (
        texts.filter(F.col("doc_id").isNotNull())
        .withColumn("start", F.explode(starts))
        .select("doc_id", "start", passage.alias("text"))
    )


def _join_ranges_to_texts(
    texts: DataFrame, ranges: DataFrame, how: str, *fields: str
) -> DataFrame:
    """Add to each text its ``digest`` and a sorted array of the ranges for its id (``stretches``).

    A null-safe join adds no not-null filter, so all of these joins reuse one shuffle of the texts.
    """
    sorted_ranges = F.sort_array(F.collect_list(F.struct(*fields))).alias("stretches")
    ranges_by_doc = ranges.groupBy(F.col("doc_id").alias("owner")).agg(sorted_ranges)
    joined = texts.join(
        ranges_by_doc, F.col("doc_id").eqNullSafe(F.col("owner")), how
    ).drop("owner")
    return joined.withColumn("digest", F.xxhash64("text"))


class _Runs:
    """The runs in a batch of passages, each with a start offset, window count and anchor."""

    def __init__(self, passages: pa.RecordBatch, length: int) -> None:
        self._passages = passages.drop_columns("text")
        self._data, self._offsets = flatten_binary_column(passages["text"])
        self.suffixes = Suffixes(self._data)
        anchors = self.suffixes.anchors(length)
        ends = self._offsets[1:] - length + 1
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[self._offsets[:-1]] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        in_passage = boundaries[:-1] < ends[self._rows(boundaries[:-1])]
        begins = boundaries[:-1][in_passage]
        stops = boundaries[1:][in_passage]

        # Periodic text keeps the same anchor indefinitely, so split long runs.
        n_splits = -(-(stops - begins) // _RUN_WINDOWS)
        self.begins = (
            np.repeat(begins, n_splits) + concat_ranges(0, n_splits) * _RUN_WINDOWS
        )
        self.windows = np.minimum(
            np.repeat(stops, n_splits) - self.begins, _RUN_WINDOWS
        )
        self.anchors = mix_bits(anchors[self.begins])

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def places(
        self, begins: np.ndarray, window_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the columns that locate each window range: its document, offset and size."""
        row_indices = self._rows(begins)
        names = self._passages.schema.names
        columns = {name: self._passages[name].to_numpy()[row_indices] for name in names}
        starts = columns["start"] + begins - self._offsets[row_indices]
        return columns | {
            "start": starts.astype(np.int32),
            "windows": window_counts.astype(np.int8),
        }

    def texts(self, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the byte slices with the given start offsets and sizes."""
        return to_binary_array(
            self._data[concat_ranges(begins, sizes)], sizes_to_offsets(sizes)
        )


def _partition_tags(
    plan: _PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", _BYTES_PER_SHUFFLE_BATCH):
        parts = []
        for passages in chunks([batch], "text", _PASSAGE_WINDOWS):
            runs = _Runs(passages, plan.length)
            locations = runs.places(runs.begins, runs.windows)
            is_hot = plan.is_crowded(runs.anchors)
            tags = np.where(is_hot, _HOT_TAG, runs.anchors.astype(np.int32))
            partition_keys = np.where(
                is_hot, mix_bits(locations["doc_id"]), runs.anchors
            )
            parts.append(pa.table(locations | {"tag": tags, "route": partition_keys}))
        yield from plan.buckets.pack(pa.concat_tables(parts)).to_batches()


def _filter_shared_runs(runs: pa.Table) -> pa.Table:
    """Keep the runs whose tag is hot or occurs in more than one document."""
    tags = runs["tag"].to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    unique_tags, tag_indices = np.unique(tags, return_inverse=True)
    representative_doc_ids = np.empty(len(unique_tags), np.int64)
    representative_doc_ids[tag_indices] = doc_ids
    is_shared = unique_tags == _HOT_TAG
    is_shared[tag_indices[doc_ids != representative_doc_ids[tag_indices]]] = True
    return runs.drop_columns("tag").filter(is_shared[tag_indices])


class _HotRunCache:
    """Per-task cache of hot runs, filled in document and offset order. Entries may be evicted."""

    def __init__(self) -> None:
        self._least_holders: dict[bytes, int] = {}
        self._document: tuple[int, int] | None = None
        self._last_starts: dict[bytes, int] = {}

    def meet(self, text: bytes, document_id: int, digest: int, start: int) -> int:
        """Record a run and check whether it has been seen before.

        Return 0 if it was seen under a lower document id, the distance to its previous occurrence
        if it was seen in the same text, and ``_UNSEEN`` otherwise.
        """
        if len(self._least_holders) > _MAX_HOT_ANCHORS // 2:
            self._least_holders, self._last_starts = {}, {}
        if self._least_holders.setdefault(text, document_id) < document_id:
            return 0
        if self._document != (document_id, digest):
            self._document, self._last_starts = (document_id, digest), {}
        previous_start = self._last_starts.get(text, start)
        self._last_starts[text] = start
        return start - previous_start if previous_start < start else _UNSEEN


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each range in the output of ``_join_ranges_to_texts``."""
    for documents in batches:
        (data, offsets), ranges = (
            flatten_binary_column(documents["text"]),
            documents["stretches"].flatten(),
        )
        row_indices = np.repeat(
            np.arange(len(documents)), value_lengths(documents["stretches"])
        )
        starts, window_counts = (
            ranges.field(name).to_numpy() for name in ("start", "windows")
        )
        begins = offsets[row_indices] + starts
        # Rows that share an id also receive each other's ranges, which may be out of bounds.
        ends = np.minimum(begins + window_counts + length - 1, offsets[row_indices + 1])
        is_valid = ends - begins >= length
        texts = [
            data[begin:end].tobytes()
            for begin, end in zip(begins[is_valid], ends[is_valid])
        ]
        locations = documents.select(["doc_id", "digest"]).take(row_indices[is_valid])
        locations = locations.append_column("start", starts[is_valid])
        yield locations.append_column("text", pa.array(texts, pa.binary()))


def _partition_runs(
    plan: _PartitionPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = _HotRunCache()
    for batch in chunks(
        _extract_excerpts(batches, plan.length), "text", _BYTES_PER_SHUFFLE_BATCH // 2
    ):
        parts = []
        for excerpts in chunks([batch], "text", _PASSAGE_WINDOWS):
            parts += _route_runs(plan, _Runs(excerpts, plan.length), cache)
        runs = pa.concat_tables(map(pa.table, parts))
        sub_bucket_ids = (runs["route"].to_numpy() % _NUM_SUB_BUCKETS).astype(np.uint8)
        yield from plan.buckets.pack(
            runs.append_column("shelf", [sub_bucket_ids])
        ).to_batches()


def _route_runs(
    plan: _PartitionPlan, runs: _Runs, cache: _HotRunCache
) -> Iterator[dict]:
    """Attach bytes and partition keys to runs. Back-references and known repeats get no bytes."""

    def build_columns(
        begins: np.ndarray, window_counts: np.ndarray, partition_keys: np.ndarray
    ) -> dict:
        texts = runs.texts(begins, window_counts + tail_bytes)
        no_backref = np.zeros(len(begins), np.int64)
        return runs.places(begins, window_counts) | {
            "echo": no_backref,
            "text": texts,
            "route": partition_keys,
        }

    tail_bytes = plan.length - 1
    is_hot = plan.is_crowded(runs.anchors)
    yield build_columns(
        runs.begins[~is_hot], runs.windows[~is_hot], runs.anchors[~is_hot]
    )

    begins = runs.begins[is_hot]
    window_counts = runs.windows[is_hot]
    locations = runs.places(begins, window_counts)
    location_values = (
        locations[name].tolist() for name in ("doc_id", "digest", "start")
    )
    texts = runs.texts(begins, window_counts + tail_bytes).to_pylist()
    backref_distances = np.fromiter(
        map(cache.meet, texts, *location_values), np.int64, len(texts)
    )
    is_resolved = backref_distances != _UNSEEN
    yield runs.places(begins[is_resolved], window_counts[is_resolved]) | {
        "echo": backref_distances[is_resolved],
        "text": pa.repeat(pa.scalar(b""), np.count_nonzero(is_resolved)),
        "route": mix_bits(locations["doc_id"][is_resolved]),
    }

    window_begins = concat_ranges(begins[~is_resolved], window_counts[~is_resolved])
    partition_keys = mix_bits(runs.suffixes.hashes(plan.length)[window_begins])
    yield build_columns(window_begins, np.ones_like(window_begins), partition_keys)


def _find_repeats_by_sub_bucket(length: int, runs: pa.Table) -> pa.Table:
    sub_bucket_ids, runs = runs["shelf"].to_numpy(), runs.drop_columns("shelf")
    sub_buckets = (
        runs.filter(sub_bucket_ids == sub_bucket_id)
        for sub_bucket_id in np.unique(sub_bucket_ids)
    )
    return pa.concat_tables(
        _find_repeated_runs(length, sub_bucket) for sub_bucket in sub_buckets
    )


def _find_repeated_runs(length: int, runs: pa.Table) -> pa.Table:
    """Trim the runs to the windows that also occur under a lower ``doc_id``.

    Identical runs are deduplicated before sorting, so the cost scales with the distinct text.
    """
    encoded = runs["text"].combine_chunks().dictionary_encode()
    runs = runs.drop_columns("text")
    text_ids = encoded.indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids, window_counts = _least_holders(
        encoded.dictionary, _reduce_by_group(np.minimum, doc_ids, text_ids), length
    )

    # In most runs, either every window is a repeat or none is.
    window_text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    lower_bounds, upper_bounds = (
        _reduce_by_group(reducer, min_doc_ids, window_text_ids, len(window_counts))
        for reducer in (np.minimum, np.maximum)
    )
    is_full_match = (window_counts[text_ids] == 0) | (doc_ids > upper_bounds[text_ids])
    partial_matches = np.flatnonzero(
        ~is_full_match & (doc_ids > lower_bounds[text_ids])
    )

    run_indices = np.repeat(partial_matches, window_counts[text_ids[partial_matches]])
    positions = concat_ranges(0, window_counts[text_ids[partial_matches]])
    is_repeat = (
        doc_ids[run_indices]
        > min_doc_ids[
            sizes_to_offsets(window_counts)[text_ids[run_indices]] + positions
        ]
    )
    run_indices = run_indices[is_repeat]
    positions = positions[is_repeat]
    first_indices = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)))
        | run_start_mask(run_indices)
    )
    matched_runs = runs.take(run_indices[first_indices])
    trimmed_runs = {
        "doc_id": matched_runs["doc_id"],
        "digest": matched_runs["digest"],
        "start": matched_runs["start"].to_numpy() + positions[first_indices],
        "windows": np.diff(first_indices, append=len(positions)),
        "echo": matched_runs["echo"],
    }
    return pa.concat_tables(
        [runs.filter(is_full_match), pa.table(trimmed_runs, schema=runs.schema)]
    )


def _least_holders(
    texts: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest document id containing each window, and the window count of each text."""
    data, offsets = flatten_binary_column(texts)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    members, group_ids = Suffixes(data).equal_groups(
        concat_ranges(offsets[:-1], window_counts), length
    )
    min_doc_ids = np.repeat(doc_ids, window_counts)
    min_doc_ids[members] = _reduce_by_group(
        np.minimum, min_doc_ids[members], group_ids
    )[group_ids]
    return min_doc_ids, window_counts


def _reduce_by_group(
    reducer: np.ufunc, values: np.ndarray, group_ids: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Return the minimum or maximum value per group id, with at least ``min_groups`` entries."""
    result = np.zeros(max(group_ids.max(initial=-1) + 1, min_groups), values.dtype)
    result[group_ids] = values
    reducer.at(result, group_ids, values)
    return result


def _filter_and_merge_runs(
    payloads: DataFrame,
    partitioner: BucketPartitioner,
    filter_runs: Callable[[pa.Table], pa.Table],
    key_columns: list[str],
) -> DataFrame:
    """Filter the runs in each bucket, then merge adjacent runs within the same passage."""

    def filter_and_repartition(runs: pa.Table) -> pa.Table:
        filtered = filter_runs(runs)
        passage_indices = (filtered["start"].to_numpy() // _PASSAGE_WINDOWS).astype(
            np.uint64
        )
        partition_keys = mix_bits(
            mix_bits(filtered["doc_id"].to_numpy()) + passage_indices
        )
        return partitioner.pack(filtered.append_column("route", [partition_keys]))

    def merge_adjacent(runs: pa.Table) -> pa.Table:
        runs = runs.sort_by([(name, "ascending") for name in (*key_columns, "start")])
        starts = runs["start"].to_numpy()
        window_counts = runs["windows"].to_numpy()
        is_range_start = run_start_mask(
            starts - sizes_to_offsets(window_counts)[:-1]
        ) | run_start_mask(starts // _PASSAGE_WINDOWS)
        for name in key_columns:
            is_range_start |= run_start_mask(runs[name].to_numpy())
        first_indices = np.flatnonzero(is_range_start)
        merged_counts = np.add.reduceat(window_counts, first_indices, dtype=np.int32)
        return (
            runs.select([*key_columns, "start"])
            .take(first_indices)
            .append_column("windows", [merged_counts])
        )

    schema = ", ".join(
        [*(f"{name} bigint" for name in key_columns), "start int, windows int"]
    )
    return partitioner.deliver(
        partitioner.deliver(payloads, filter_and_repartition, PAYLOAD_SCHEMA),
        merge_adjacent,
        schema,
    )


def _remove_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches, "text"):
        rows = documents.to_pylist()
        spans = [_spans(row["stretches"] or [], row["digest"], length) for row in rows]
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": [len(row["text"]) for row in rows],
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": [
                    _delete_spans(row["text"], row_spans)
                    for row, row_spans in zip(rows, spans)
                ],
            }
        )


def _spans(repeats: list[dict], digest: int, length: int) -> list[tuple[int, int]]:
    """Merge the repeated windows of the text with this digest into maximal byte spans."""
    spans = []
    for start, stop in _resolve_repeated_windows(
        [repeat for repeat in repeats if repeat["digest"] == digest]
    ):
        end = stop + length - 1
        if spans and start <= spans[-1][1]:
            start, previous_end = spans.pop()
            end = max(end, previous_end)
        spans.append((start, end))
    return spans


def _resolve_repeated_windows(ranges: list[dict]) -> list[tuple[int, int]]:
    """Return a text's repeated window ranges in order.

    A window in a back-reference counts as a repeat if the window it points to is one.
    """
    bounds = [(entry["start"], entry["start"] + entry["windows"]) for entry in ranges]
    backref_distances = [entry["echo"] for entry in ranges]
    if not any(backref_distances):
        return bounds
    is_repeat = np.zeros(max(stop for _, stop in bounds), bool)
    for (start, stop), distance in zip(bounds, backref_distances):
        # A back-reference that overlaps its source repeats the source periodically.
        source_mask = (
            is_repeat[start - distance : min(start, stop - distance)]
            if distance
            else [True]
        )
        n_copies = (stop - start) // len(source_mask) + 1
        is_repeat[start:stop] |= np.tile(source_mask, n_copies)[: stop - start]
    edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _delete_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
