"""Writes a corpus as Huffman-coded token ids, and reads it back.

A token directory holds two Parquet tables. ``codebook`` has each ``token_id`` in use, its ``count``
across the corpus and its code ``length``, from which the canonical code is derived. ``documents``
has one row per document, sorted by ascending ``doc_id`` within and across files:

- ``start`` and ``n_tokens``: its offset and length in the global token stream;
- ``bits``: its encoded tokens, in the format described in ``huffman``;
- ``checkpoints``: the bit offset of each of its blocks.

Parquet is only the container. It lets Spark commit the files on any storage system, and lets
readers skip to a ``doc_id`` or a ``start``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    to_binary_array,
    chunks,
    flatten_binary_column,
    to_list_array,
    sizes_to_offsets,
    to_utf8_bytes,
)
from tillbook.llm.huffman import (
    EncodedSequences,
    HuffmanCode,
    count_blocks,
    compute_code_lengths,
)
from tillbook.llm.rows import doc_id
from tillbook.llm.tokenizer import SharedTokenizer
from tillbook.sources.scratch import staged

CODEBOOK_SCHEMA = "token_id bigint, count bigint, length bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
# The file plan is sent to every task, so cap the file count and write larger files instead.
MAX_FILES = 1 << 17
# Large chunks amortize one lookup over many words; small ones keep the codec's arrays in CPU cache.
_TEXT_BYTES_PER_STEP = 1 << 22
_CODER_BYTES_PER_STEP = 1 << 19
# The sort key is unique, so rows with the same doc_id can be split across files.
_SORT_KEY = ("has_id", "doc_id", "digest", "row")


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = 18,
    tokens_per_file: int = 1 << 24,
) -> None:
    """Encode each document (``doc_id``, ``text``), append ``end_id``, and write a token directory.

    Texts are tokenized once, and only their Huffman-encoded form is shuffled for sorting.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Invalid UTF-8
    bytes become replacement characters. Every row is written, including duplicates. Null ids sort
    first. Rows with the same id are ordered by a hash of their tokens and may span multiple files.
    Empty input produces empty tables, and other columns are ignored. Fails if the output tables
    already exist.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    id_limit = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.dtype("<u2" if id_limit <= 1 << 16 else "<u4")
    text = F.make_valid_utf8(to_utf8_bytes("text").cast("string")).cast("binary")
    tokenized = documents.select(doc_id(), text.alias("text")).mapInArrow(
        partial(_tokenize, tokenizer, end_id, id_type),
        "doc_id bigint, n_tokens bigint, ids binary",
    )
    sort_columns = {
        "has_id": F.col("doc_id").isNotNull().cast("bigint"),
        "digest": F.xxhash64("ids"),
        "row": F.monotonically_increasing_id(),
    }
    tokens = staged(tokenized.withColumns(sort_columns))

    codebook = _build_codebook(tokens, id_limit, id_type, max_code_bits)
    first_places, file_starts = _plan_files(tokens, codebook, tokens_per_file)
    encoded = tokens.mapInArrow(
        partial(_encode, codebook, id_type, first_places, file_starts),
        "file int, file_start bigint, doc_id bigint, digest bigint, n_tokens bigint, "
        "checkpoints array<bigint>, bits binary",
    )
    file_window = Window.partitionBy("file").orderBy("doc_id", "digest", "bits")
    cumulative_tokens = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    (
        encoded.repartitionById(len(first_places) + 1, "file")
        .withColumn(
            "start", F.col("file_start") + cumulative_tokens - F.col("n_tokens")
        )
        .select("doc_id", "start", "n_tokens", "checkpoints", "bits")
        .write.parquet(f"{path}/documents")
    )
    # Write the codebook last so that its presence marks the directory as complete.
    spark.createDataFrame(codebook, CODEBOOK_SCHEMA).coalesce(1).write.parquet(
        f"{path}/codebook"
    )


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token directory.

    ``ids`` holds little-endian unsigned 32-bit integers. ``where`` is an optional predicate on the
    other three columns. It is pushed down to the scan, so only matching documents are decoded.
    """
    codebook = spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/codebook").toArrow()
    encoded = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    return (encoded if where is None else encoded.filter(where)).mapInArrow(
        partial(_decode, codebook),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize(
    tokenizer: SharedTokenizer,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches, "text", _TEXT_BYTES_PER_STEP):
        ids, offsets = tokenizer.encoder().encode(documents["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _build_codebook(
    tokens: DataFrame, id_limit: int, id_type: np.dtype, max_code_bits: int
) -> pa.Table:
    """Count token frequencies and assign code lengths. The result is bounded by vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for documents in chunks(batches, "ids"):
            counts += np.bincount(
                flatten_binary_column(documents["ids"])[0].view(id_type),
                minlength=id_limit,
            )
        used_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": used_ids, "count": counts[used_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id bigint, count bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))
    totals = totals.toArrow().sort_by("token_id")
    return totals.append_column(
        "length", [compute_code_lengths(totals["count"].to_numpy(), max_code_bits)]
    )


def _plan_files(
    tokens: DataFrame, codebook: pa.Table, tokens_per_file: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``_SORT_KEY`` of each file but the first, and each file's token offset."""
    num_files = min(
        int(codebook["count"].to_numpy().sum()) // tokens_per_file + 1, MAX_FILES
    )
    plan = (
        tokens.select(*_SORT_KEY, "n_tokens")
        .repartitionByRange(num_files, *_SORT_KEY)
        .withColumn("file", F.spark_partition_id())
        .groupBy("file")
        .agg(
            F.min(F.struct(*_SORT_KEY)).alias("first"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select("file", "first.*", "n_tokens")
        .toArrow()
        .sort_by("file")
    )
    return _get_sort_keys(plan)[1:], sizes_to_offsets(plan["n_tokens"].to_numpy())


def _get_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return each row's ``_SORT_KEY`` as a NumPy record that sorts the same way as in Spark."""
    return np.rec.fromarrays([rows[name].fill_null(0).to_numpy() for name in _SORT_KEY])


def _build_huffman_code(codebook: pa.Table) -> HuffmanCode:
    return HuffmanCode(codebook["token_id"].to_numpy(), codebook["length"].to_numpy())


def _encode(
    codebook: pa.Table,
    id_type: np.dtype,
    first_places: np.ndarray,
    file_starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = _build_huffman_code(codebook)
    for documents in chunks(batches, "ids", _CODER_BYTES_PER_STEP):
        ids = flatten_binary_column(documents["ids"])[0].view(id_type)
        encoded = codec.encode(ids, documents["n_tokens"].to_numpy())
        file_indices = np.searchsorted(
            first_places, _get_sort_keys(documents), "right"
        ).astype(np.int32)
        block_offsets = sizes_to_offsets(count_blocks(encoded.sizes))
        yield pa.record_batch(
            {
                "file": file_indices,
                "file_start": file_starts[file_indices],
                "doc_id": documents["doc_id"],
                "digest": documents["digest"],
                "n_tokens": encoded.sizes,
                "checkpoints": to_list_array(encoded.checkpoints, block_offsets),
                "bits": to_binary_array(encoded.data, encoded.byte_offsets),
            }
        )


def _decode(
    codebook: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _build_huffman_code(codebook)
    for documents in chunks(batches, "bits", _CODER_BYTES_PER_STEP):
        sizes = documents["n_tokens"].to_numpy()
        checkpoints = documents["checkpoints"].flatten().to_numpy()
        ids = codec.decode(
            EncodedSequences(
                *flatten_binary_column(documents["bits"]), checkpoints, sizes
            )
        )
        decoded = to_binary_array(
            ids.astype("<u4", copy=False), sizes_to_offsets(sizes)
        )
        yield documents.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", decoded
        )
