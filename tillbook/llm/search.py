"""Exact top-k retrieval over a ``lexical_index`` for many queries at once.

Only the postings for the query terms are read, and each task processes whole shards. For a given
query, summing each term's maximum impact in a stratum gives an upper bound on that stratum's
scores. Strata are scored in descending order of upper bound until the bound falls below the top-k
threshold, which a task carries across shards. Each task emits its local top k per query, and Spark
merges the results.

Queries are broadcast one block at a time, with a bounded number of terms per block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    run_start_mask,
    chunks,
    flatten_binary_column,
    groups,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tillbook.llm.lexical_index import (
    HEADER_TERM,
    RUN_DTYPE,
    BM25Scorer,
    read_index,
    write_index,
)
from tillbook.llm.words import split_ascii_folded_column
from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import new_scratch_path, staged

TOP_K = 20
BLOCK_TERMS = 1 << 19
# Strata are scored in geometrically growing batches: the initial size and the growth factor.
_FIRST_VISITS, _GROWTH = 16, 3


def rank_documents(
    documents: DataFrame, queries: DataFrame, top: int = TOP_K
) -> DataFrame:
    """Index the documents on shared storage with default settings, then run ``search_index``."""
    index_path = new_scratch_path(documents.sparkSession, "index")
    write_index(documents, index_path)
    return search_index(index_path, queries, top)


def search_index(
    index_path: str,
    queries: DataFrame,
    top: int = TOP_K,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each query (``item_id``, ``text``).

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are weighted by
    their frequency in the query. Ties are broken by ascending ``doc_id``, with nulls last.

    Queries that are null, empty or contain only unknown terms return no rows. Queries are never
    truncated. Duplicate rows count as one query; different texts with the same id, or a null id,
    are ranked separately. The result is empty if there are no queries or no documents, and other
    columns are ignored. ``block_terms`` is the approximate number of query terms a task holds in
    memory at once, and does not affect the result.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    postings, scoring = read_index(queries.sparkSession, index_path)
    term_weights = staged(_compute_term_weights(queries, postings, scoring))
    n_blocks = term_weights.count() // block_terms + 1
    block_results = (
        _search_block(
            postings,
            scoring,
            term_weights.filter(F.pmod("query", n_blocks) == block_id),
            top,
        )
        for block_id in range(n_blocks)
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return (
        reduce(DataFrame.union, block_results)
        .select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(F.col("rank") <= top)
    )


class TopKCollector:
    """Tracks the highest-scoring documents seen so far for one query."""

    def __init__(self, top: int) -> None:
        self._top = top
        # Sorted ascending by (negated score, id is null, id).
        self._keys = np.empty((3, 0), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return -self._keys[0, -1] if self._keys.shape[1] == self._top else 1

    def offer(self, scores: np.ndarray, id_keys: np.ndarray) -> None:
        """Merge a batch of scored documents into the top k."""
        candidates = np.flatnonzero(scores >= self.threshold)
        if len(candidates):
            keys = np.hstack(
                [self._keys, np.vstack([-scores[candidates], id_keys[:, candidates]])]
            )
            self._keys = keys[:, np.lexsort(keys[::-1])[: self._top]]

    def rows(self) -> dict[str, pa.Array]:
        """Return the ``doc_id`` and ``score`` columns, highest score first."""
        negated_scores, is_null, doc_ids = self._keys
        return {
            "doc_id": pa.array(doc_ids, mask=is_null == 1),
            "score": pa.array(-negated_scores),
        }


class Shard:
    """An index shard's header row and a subset of its posting lists.

    A cell is the part of one posting list that falls in one stratum.
    """

    def __init__(self, rows: pa.RecordBatch, scoring: BM25Scorer) -> None:
        header, posting_lists = rows[:1], rows[1:]
        doc_ids = header["doc_ids"].flatten()
        normalisers = header["normalisers"].flatten().to_numpy()
        self.terms = posting_lists["term"]
        self.n_strata = len(normalisers)
        self._id_keys = np.vstack([doc_ids.is_null(), doc_ids.fill_null(0)])
        self._documents = flatten_binary_column(posting_lists["documents"])[0].view(
            "<i4"
        )

        data, offsets = flatten_binary_column(posting_lists["runs"])
        runs = data.view(RUN_DTYPE)
        list_run_offsets = offsets // RUN_DTYPE.itemsize
        strata = runs["stratum"].astype(np.int64)
        stratum_tf_keys, key_indices = np.unique(
            strata << 32 | runs["tf"], return_inverse=True
        )
        self._impacts = scoring.impacts(
            stratum_tf_keys & 0xFFFFFFFF, normalisers[stratum_tf_keys >> 32]
        )[key_indices]
        self._run_documents = sizes_to_offsets(runs["size"])

        is_cell_start = np.append(run_start_mask(strata), True)
        is_cell_start[list_run_offsets] = True
        self._cell_runs = np.flatnonzero(is_cell_start)
        self._cell_strata = strata[self._cell_runs[:-1]]
        self._list_cells = np.searchsorted(self._cell_runs, list_run_offsets)

    def search(
        self, list_indices: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Collect a query's hits from its weighted posting lists; return the count of strata visited."""
        cells, weights = _expand_groups(list_indices, self._list_cells, weights)
        strata = self._cell_strata[cells]
        upper_bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(upper_bounds, strata, weights * self._impacts[self._cell_runs[cells]])
        stratum_ranks = np.argsort(np.argsort(-upper_bounds))[strata]

        n_visited = 0
        while (
            n_candidates := np.count_nonzero(upper_bounds >= collector.threshold)
        ) > n_visited:
            batch_end = min(n_candidates, max(n_visited * _GROWTH, _FIRST_VISITS))
            in_batch = (n_visited <= stratum_ranks) & (stratum_ranks < batch_end)
            collector.offer(
                self._scores(cells[in_batch], weights[in_batch]), self._id_keys
            )
            n_visited = batch_end
        return n_visited

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        runs, weights = _expand_groups(cells, self._cell_runs, weights)
        postings, contributions = _expand_groups(
            runs, self._run_documents, weights * self._impacts[runs]
        )
        scores = np.zeros(self._id_keys.shape[1], np.int64)
        np.add.at(scores, self._documents[postings], contributions)
        return scores


def _expand_groups(
    group_ids: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices of the given groups, and each group's value repeated per member."""
    sizes = offsets[group_ids + 1] - offsets[group_ids]
    return concat_ranges(offsets[group_ids], sizes), np.repeat(values, sizes)


def _compute_term_weights(
    queries: DataFrame, postings: DataFrame, scoring: BM25Scorer
) -> DataFrame:
    """Compute the ``weight`` of each ``term`` per ``query``, dropping terms that cannot score."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, word_counts = split_ascii_folded_column(batch["text"])
            query_keys = batch.drop_columns("text").take(
                np.repeat(np.arange(len(batch)), word_counts)
            )
            yield query_keys.append_column("term", words)

    texts = queries.select(
        F.col("item_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).distinct()
    query_terms = staged(
        texts.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text")
        .mapInArrow(tokenize, "query bigint, item_id bigint, term binary")
        .groupBy("query", "item_id", "term")
        .count()
    )
    postings_by_term = postings.join(
        query_terms.select("term").distinct(), "term"
    ).groupBy("term")
    weights = postings_by_term.agg(scoring.weight(F.sum("df")).alias("weight")).filter(
        "weight > 0"
    )
    return join_lookup(query_terms, weights, ["term"], "inner").select(
        "query", "item_id", "term", (F.col("weight") * F.col("count")).alias("weight")
    )


def _search_block(
    postings: DataFrame, scoring: BM25Scorer, query_block: DataFrame, top: int
) -> DataFrame:
    """Return each task's top hits for a query block, materialized before the next is broadcast."""
    spark = postings.sparkSession
    queries = query_block.toArrow().sort_by("query")
    terms = pa.table({"term": [HEADER_TERM, *queries["term"].unique().to_pylist()]})
    shared = spark.sparkContext.broadcast(queries)
    results = staged(
        postings.join(F.broadcast(spark.createDataFrame(terms)), "term", "left_semi")
        .repartition("shard")
        .sortWithinPartitions("shard", "term")
        .mapInArrow(
            partial(_search_shards, scoring, top, shared),
            "query bigint, item_id bigint, doc_id bigint, score bigint",
        )
    )
    shared.destroy()
    return results


def _search_shards(
    scoring: BM25Scorer, top: int, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = shared.value
    weights = queries["weight"].to_numpy()
    query_starts = np.flatnonzero(run_start_mask(queries["query"].to_numpy()))
    collectors = [TopKCollector(top) for _ in query_starts]
    for rows in groups(batches, "shard"):
        if len(rows) == 1:
            continue
        shard = Shard(rows, scoring)
        list_indices = (
            pc.index_in(queries["term"], shard.terms).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(list_indices >= 0)
        for term_indices, collector in zip(
            np.split(
                matched_indices, np.searchsorted(matched_indices, query_starts[1:])
            ),
            collectors,
        ):
            if len(term_indices):
                shard.search(
                    list_indices[term_indices], weights[term_indices], collector
                )

    if results := [pa.table(collector.rows()) for collector in collectors]:
        query_keys = queries.select(["query", "item_id"]).take(
            np.repeat(query_starts, list(map(len, results)))
        )
        columns = [*query_keys.columns, *pa.concat_tables(results).columns]
        ranked = pa.table(columns, ["query", "item_id", "doc_id", "score"])
        yield from ranked.combine_chunks().to_batches()
