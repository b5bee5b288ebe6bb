"""Pack documents into fixed-length training sequences, splitting only those that are too long.

This is bin packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024), solved here
as a tree reduction. Pieces are hashed into partitions of bounded size, so each partition reflects
the corpus's length distribution regardless of input order. A partition packs its items with
best-fit decreasing and emits the nearly full bins. The underfull bins of several partitions become
the items of their parent partition, and the process repeats up to the root.

Best fit leaves at most one bin half empty, and two fuller bins can never merge. A parent therefore
needs only the emptiest few bins of each child, and no partition grows larger than the leaf
partitions. Packing uses only ids and lengths; the tokens are joined back at the end.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    to_binary_array,
    chunks,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tillbook.llm.rows import doc_id
from tillbook.llm.tokenizer import SharedTokenizer
from tillbook.sources.scratch import staged

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TEXT_BYTES_PER_STEP = 1 << 22


@dataclass(frozen=True)
class PackingConfig:
    """The sequence ``capacity`` in tokens and the shape of the reduction tree.

    A partition holds up to roughly ``partition_items`` items, and ``fan_in`` partitions share a
    parent. A bin is nearly full if its remaining capacity is at most ``slack`` tokens.
    """

    capacity: int = 2048
    partition_items: int = 1 << 14
    fan_in: int = 8
    slack: int = 2

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.slack < 0
            or not 2 <= self.fan_in <= self.partition_items
        ):
            raise ValueError(
                "needs capacity >= 1, slack >= 0 and 2 <= fan_in <= partition_items"
            )


def pack_documents(
    documents: DataFrame,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build training sequences with ``split_documents``, ``pack_pieces``, ``assemble_sequences``."""
    pieces = split_documents(documents, end_id, config.capacity, tokenizer_path)
    return assemble_sequences(pack_pieces(pieces, config))


def split_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = PackingConfig.capacity,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document (``doc_id``, ``text``), append ``end_id``, and split it into pieces.

    The result has ``PIECES_SCHEMA``. All pieces but the first have ``capacity`` tokens, so a
    document that fits is a single piece. ``piece`` is a zero-based index, ``start`` is the token
    offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text yields only the end id, and texts are never truncated. Invalid UTF-8 bytes
    become replacement characters. Every row is processed, including duplicates and rows with a
    null id. Empty input returns no rows, and other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    text = F.make_valid_utf8(to_utf8_bytes("text").cast("string")).cast("binary")
    texts = documents.select(doc_id(), text.alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, end_id, capacity), PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces in a sequence are contiguous from offset 0. Sequence ids and the placement of
    equal-length rows are arbitrary, but deterministic for a given input partitioning.

    A null length is treated as zero; a negative length or one above the capacity raises an error.
    Every row is assigned, including duplicates. Empty input returns no rows. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all other columns pass through.
    """
    size = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("size")
    item_id = F.monotonically_increasing_id().alias("item")
    # Materialize immediately so that a task retry cannot assign different ids.
    indexed = staged(pieces.select(item_id, size, F.struct("*").alias("row")))
    partitions = max(-(-indexed.count() // config.partition_items), 1)
    partition_id = F.pmod(F.xxhash64("item"), F.lit(partitions)).alias("partition")
    assignments = _assign_bins(
        indexed.select(partition_id, "item", "size"), partitions, config
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return indexed.join(assignments, "item").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``length`` and ``ids``.

    ``pieces`` lists, in order, the document span at each offset, which is needed to mask
    cross-document attention. Sequences are not padded.
    """
    fields = ("offset", "length", "doc_id", "piece", "start")
    parts = F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("parts")
    piece_metadata = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), piece_metadata.alias("pieces")
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that fits it, opening a new bin if none does.

    Returns each item's bin, identified by the index of the bin's first item, and its offset there.
    """
    open_bins, bins, offsets = [], [], []
    for index, size in enumerate(sizes):
        best_fit = bisect_left(open_bins, (size,))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, index)
        )
        insort(open_bins, (remaining - size, bin_id))
        bins.append(bin_id)
        offsets.append(capacity - remaining)
    return bins, offsets


def _assign_bins(items: DataFrame, partitions: int, config: PackingConfig) -> DataFrame:
    """Pack recursively up to the root and return each ``item``'s final ``bin`` and ``offset``."""

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, config)

    schema = (
        "partition bigint, item bigint, bin bigint, offset bigint, underfull bigint"
    )
    assignments = staged(items.groupBy("partition").applyInArrow(pack, schema))
    if partitions == 1:
        return assignments.select("item", "bin", "offset")

    underfull_bins = assignments.filter(F.col("underfull").isNotNull()).selectExpr(
        f"partition div {config.fan_in} AS partition", "item", "underfull AS size"
    )
    merged = _assign_bins(underfull_bins, -(-partitions // config.fan_in), config)
    reassignments = staged(merged.filter("item != bin").toDF("bin", "host", "shift"))
    return assignments.join(reassignments, "bin", "left").selectExpr(
        "item", "coalesce(host, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


def _pack_partition(items: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one partition with best-fit decreasing, identifying each bin by its first item.

    If a bin is promoted to the parent partition, that item's ``underfull`` holds the bin's size.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = items["size"].to_numpy()
    if sizes[0] > config.capacity or sizes[-1] < 0:
        raise ValueError(f"every length must be from 0 to {config.capacity}")
    bins, offsets = pack_best_fit(sizes.tolist(), config.capacity)

    bin_sizes = np.zeros(len(sizes), np.int64)
    np.add.at(bin_sizes, bins, sizes)
    bin_ids = np.unique(bins)
    emptiest_bins = bin_ids[np.argsort(bin_sizes[bin_ids], kind="stable")]
    emptiest_bins = emptiest_bins[: config.partition_items // config.fan_in]
    is_promoted = np.zeros(len(sizes), bool)
    is_promoted[emptiest_bins] = (
        bin_sizes[emptiest_bins] < config.capacity - config.slack
    )
    return pa.table(
        {
            "partition": items["partition"],
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "underfull": pa.array(bin_sizes, mask=~is_promoted),
        }
    )


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches, "text", _TEXT_BYTES_PER_STEP):
        ids, offsets = tokenizer.encoder().encode(documents["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(ids, sizes_to_offsets(ends - starts)),
            }
        )
