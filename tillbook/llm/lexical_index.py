"""An inverted index for BM25 in which documents are stratified by length.

BM25 depends on document length only through the normaliser m. Documents with equal m form a
stratum, within which a term's score contribution depends only on its term frequency tf. Each
term's postings are therefore sorted by stratum and then by descending tf, in runs of equal impact.
The first run in a stratum gives an upper bound for the rest.

The corpus is split into shards of a few megabytes, each indexed by the task that reads it. This
avoids a shuffle, and no term, stratum or duplicate group can overload a task. An index has two
tables:

- ``postings`` has one row per ``shard`` and ``term``, with the shard-level document frequency
  ``df``, the ``runs`` (see ``RUN_DTYPE``) and their ``documents`` as 32-bit shard-local indices.
  The row with the empty term is the shard header, which holds the shard's ``doc_ids`` and the
  ``normalisers`` of its strata.
- ``scoring`` has a single row with the fields of ``BM25Scorer``.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import (
    to_binary_array,
    run_start_mask,
    chunks,
    sizes_to_offsets,
    to_utf8_bytes,
)
from tillbook.llm.rows import doc_id
from tillbook.llm.words import split_ascii_folded_column

POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "df": pa.int64(),
        "runs": pa.binary(),
        "documents": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "normalisers": pa.list_(pa.int64()),
    }
)
RUN_DTYPE = np.dtype([("stratum", "<i4"), ("tf", "<i4"), ("size", "<i4")])
HEADER_TERM = b""
SHARD_BYTES = 1 << 23


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25 scoring, so that scores do not depend on summation order.

    ``n_documents`` counts documents with at least one term, and ``n_terms`` counts all their term
    occurrences.
    """

    n_documents: int
    n_terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def normaliser(self, doc_length: int) -> int:
        """Return the document length as a percentage of the mean, interpolated towards 100."""
        scaled_length = (
            self.b_percent * doc_length * self.n_documents // max(self.n_terms, 1)
        )
        return 100 - self.b_percent + scaled_length

    def impacts(self, tf: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * normalisers)

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(
            1000 * F.ln(F.lit(2.0 * self.n_documents + 2) / (2 * doc_freq + 1))
        )


def write_index(
    documents: DataFrame,
    path: str,
    k1_tenths: int = BM25Scorer.k1_tenths,
    b_percent: int = BM25Scorer.b_percent,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Index every term of every document (``doc_id``, ``text``) into a new directory.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty texts have no terms and are excluded from the document count. Texts are never
    truncated. Each row is a separate document, even if it is a duplicate or has a null id. Empty
    input produces an empty index, extra columns are ignored, and writing over an existing index
    raises an error. ``shard_bytes`` affects performance but not search results.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 must not be negative, and b must be from 0 to 100 percent")
    texts_df = documents.select(doc_id(), to_utf8_bytes("text").alias("text"))
    counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "n_documents bigint, n_terms bigint"
    )
    n_documents, n_terms = counts_df.groupBy().sum().first()
    scorer = BM25Scorer(n_documents or 0, n_terms or 0, k1_tenths, b_percent)

    index_partition = partial(_index_shards, scorer, shard_bytes)
    postings_df = texts_df.mapInArrow(
        index_partition, from_arrow_schema(POSTINGS_SCHEMA)
    )
    postings_df.write.parquet(f"{path}/postings", compression="zstd")
    # Write this table last so that its presence marks the index as complete.
    scoring_df = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(scorer)])
    )
    scoring_df.write.parquet(f"{path}/scoring")


def read_index(spark: SparkSession, path: str) -> tuple[DataFrame, BM25Scorer]:
    """Load the ``postings`` table and its scorer from an index directory."""
    scorer = BM25Scorer(**spark.read.parquet(f"{path}/scoring").first().asDict())
    return (
        spark.read.schema(from_arrow_schema(POSTINGS_SCHEMA)).parquet(
            f"{path}/postings"
        ),
        scorer,
    )


def index_shard(
    batch: pa.RecordBatch, scoring: BM25Scorer, shard: int
) -> pa.RecordBatch:
    """Build one shard's postings (see ``POSTINGS_SCHEMA``), with the header row first."""
    tokens, doc_lengths = split_ascii_folded_column(batch["text"])
    doc_normalisers = np.fromiter(
        map(scoring.normaliser, doc_lengths.tolist()), np.int64
    )
    normalisers, doc_strata = np.unique(doc_normalisers, return_inverse=True)

    encoded = tokens.dictionary_encode()
    n_docs = len(batch)
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) * n_docs + np.repeat(
        np.arange(n_docs), doc_lengths
    )
    term_doc_keys, tf = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_keys, n_docs)
    term_stratum_keys = term_ids * len(normalisers) + doc_strata[doc_indices]
    order = np.lexsort((-tf, term_stratum_keys))
    doc_indices, tf = doc_indices[order], tf[order]

    run_starts = np.flatnonzero(
        run_start_mask(term_stratum_keys[order]) | run_start_mask(tf)
    )
    runs = np.empty(len(run_starts), RUN_DTYPE)
    runs["stratum"], runs["tf"] = doc_strata[doc_indices[run_starts]], tf[run_starts]
    runs["size"] = np.diff(run_starts, append=len(doc_indices))
    doc_freq = np.bincount(term_ids)
    postings = {
        "shard": np.full(len(doc_freq), shard),
        "term": encoded.dictionary,
        "df": doc_freq,
        "runs": to_binary_array(
            runs, np.searchsorted(run_starts, sizes_to_offsets(doc_freq))
        ),
        "documents": to_binary_array(
            doc_indices.astype("<i4"), sizes_to_offsets(doc_freq)
        ),
        **dict.fromkeys(
            ("doc_ids", "normalisers"), pa.nulls(len(doc_freq), pa.list_(pa.int64()))
        ),
    }
    header = {"doc_ids": batch["doc_id"].to_pylist(), "normalisers": normalisers}
    header_batch = pa.RecordBatch.from_pylist(
        [header | {"shard": shard, "term": HEADER_TERM}], POSTINGS_SCHEMA
    )
    return pa.concat_batches(
        [header_batch, pa.record_batch(postings, schema=POSTINGS_SCHEMA)]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        tokens, doc_lengths = split_ascii_folded_column(batch["text"])
        yield pa.record_batch(
            {"n_documents": [np.count_nonzero(doc_lengths)], "n_terms": [len(tokens)]}
        )


def _index_shards(
    scoring: BM25Scorer, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, batch in enumerate(chunks(batches, "text", shard_bytes), first_shard):
        yield index_shard(batch, scoring, shard)
