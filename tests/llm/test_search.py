import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import to_multiset, edge_case_documents, run_duckdb_query, table
from tillbook.llm.lexical_index import RUN_DTYPE, BM25Scorer, index_shard, write_index
from tillbook.llm.queries import benchmark_rankings
from tillbook.llm.search import TopKCollector, Shard, rank_documents, search_index
from tillbook.llm.statements import BENCHMARK_RANKINGS
from tillbook.llm.words import split_ascii_folded_column

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(documents, queries, top=20, k1=12, b=25):
    term_freqs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in documents
        if tokenize_terms(text)
    ]
    n_documents = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score(terms, tf):
        length_norm = 100 - b + b * tf.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms
            if term in tf
        )

    for item_id, text in set(queries):
        terms = tokenize_terms(text)
        scored = sorted(
            (-score(terms, tf), doc_id is None, doc_id) for doc_id, tf in term_freqs
        )
        for rank, (neg_score, _, doc_id) in enumerate(scored[:top], 1):
            if neg_score < 0:
                yield item_id, rank, doc_id, -neg_score


def generate_skewed_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = [f"W{n}é" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    sizes = (int(max_words ** rng.random()) for _ in range(count))
    return [
        (n, ", ".join(rng.choices(words, weights, k=size)))
        for n, size in enumerate(sizes)
    ]


def build_test_shard(documents):
    doc_ids, texts = zip(*documents)
    scorer = BM25Scorer(len(texts), sum(len(tokenize_terms(text)) for text in texts))
    batch = pa.record_batch(
        {"doc_id": list(doc_ids), "text": pa.array(texts, pa.binary())}
    )
    return index_shard(batch, scorer, shard=0), scorer


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _@\x00\x7fÉ中", max_size=8), min_size=1, max_size=5))
def test_column_tokenization_matches_per_text_tokenization(texts):
    words, lengths = split_ascii_folded_column(
        pa.array(["cut off", *texts], pa.binary())[1:]
    )
    assert words.to_pylist() == [
        term.encode() for text in texts for term in tokenize_terms(text)
    ]
    assert lengths.tolist() == [len(tokenize_terms(text)) for text in texts]


@pytest.mark.parametrize(
    ("top", "k1", "b", "shard_bytes", "block_terms"),
    [
        (20, 12, 25, 1 << 20, 1 << 20),
        (3, 20, 100, 3000, 100),
        (500, 0, 0, 20_000, 1 << 20),
    ],
)
def test_search_matches_brute_force_bm25(
    spark, tmp_path, side_by_side, top, k1, b, shard_bytes, block_terms
):
    def check(top, k1, b, shard_bytes, block_terms):
        documents = generate_skewed_texts(1, 400, 900)
        queries = generate_skewed_texts(2, 25, 40)
        write_index(table(spark, documents), f"{tmp_path}/{top}", k1, b, shard_bytes)
        result_df = search_index(
            f"{tmp_path}/{top}",
            table(spark, queries, BENCHMARK_SCHEMA),
            top,
            block_terms,
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_bm25(documents, queries, top, k1, b)
        )

    side_by_side(check)


def test_postings_are_sorted_by_stratum_then_descending_term_frequency():
    postings, _ = build_test_shard(
        [(7, "a b c d e f"), (8, "a b"), (9, "A a"), (10, "b a")]
    )
    header, term_a_postings = postings.to_pylist()[:2]
    assert (header["doc_ids"], header["normalisers"]) == ([7, 8, 9, 10], [91, 125])
    assert np.frombuffer(term_a_postings["runs"], RUN_DTYPE).tolist() == [
        (0, 2, 1),
        (0, 1, 2),
        (1, 1, 1),
    ]
    assert np.frombuffer(term_a_postings["documents"], "<i4").tolist() == [2, 1, 3, 0]


def test_score_bounds_prune_most_strata():
    documents = generate_skewed_texts(3, 1000, 3000)
    shard = Shard(*build_test_shard(documents))
    collector = TopKCollector(5)
    term_ids = np.array([shard.terms.to_pylist().index("w40é".encode())])
    assert shard.search(term_ids, np.array([1]), collector) < shard.n_strata / 4
    expected = [
        doc_id for _, _, doc_id, _ in brute_force_bm25(documents, [(0, "w40é")], top=5)
    ]
    assert collector.rows()["doc_id"].to_pylist() == expected


def test_breaks_ties_by_lowest_doc_id(spark):
    documents = [
        (n, f"the other {n}" if n % 3 else "the same text") for n in range(3000, 0, -1)
    ]
    result_df = rank_documents(
        table(spark, documents), table(spark, [(1, "same the")], BENCHMARK_SCHEMA)
    )
    assert [row.doc_id for row in sorted(result_df.collect())] == list(range(3, 63, 3))


def test_handles_edge_case_documents_and_queries(spark):
    documents = [
        *edge_case_documents(),
        (None, "two words"),
        (-5, "Two, words"),
        (1, "É é a_b"),
    ]
    texts = [
        None,
        "",
        "?!",
        "unknown",
        "two two ONE",
        "É b",
        *(text for _, text in documents[5:]),
    ]
    queries = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "words"),
        (None, "one"),
        (None, "two"),
    ]
    result_df = rank_documents(
        table(spark, documents), table(spark, queries, BENCHMARK_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(brute_force_bm25(documents, queries))


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_corpus_or_queries_return_no_results(
    spark, side_by_side, documents, items
):
    def check(documents, items):
        assert not rank_documents(
            table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()

    side_by_side(check)


def test_write_index_rejects_existing_output(spark, tmp_path):
    (tmp_path / "postings").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_index(table(spark, []), str(tmp_path))


def test_benchmark_rankings_query_matches_duckdb(spark, corpus):
    assert to_multiset(benchmark_rankings(spark, corpus)) == to_multiset(
        run_duckdb_query(corpus, BENCHMARK_RANKINGS)
    )
