import hashlib
import random
import re
import time
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm import repeats
from tillbook.llm.queries import repeated_bytes
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.suffixes import Suffixes

small_alphabet_bytes = st.lists(
    st.sampled_from([b"a", b"\x00", b"\xff", b"abababababab"])
).map(b"".join)


def sliding_windows(data, length):
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force_substring_dedup(documents, length):
    documents = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in documents if row[0] is not None):
        for window in sliding_windows(data, length):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, data in documents:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_suffix_sort_returns_exactly_the_repeated_windows_in_order(data, depth):
    windows = sliding_windows(data, depth)
    suffixes = Suffixes(np.frombuffer(data, np.uint8))
    positions, group_ids = suffixes.equal_groups(np.arange(len(windows)), depth)
    repeated = sorted(window for window, count in Counter(windows).items() if count > 1)
    assert [windows[n] for n in positions] == sorted(
        w for w in windows if w in repeated
    )
    assert [repeated[n] for n in group_ids] == [windows[n] for n in positions]
    anchors = suffixes.anchors(depth).tolist()
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"crowded_share": 0.005, "bucket_bytes": 9000, "fan_out": 8}),
        (7, {"crowded_share": 0.0005}),
        (1, {}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, side_by_side, length, options):
    def check(length, options):
        rng = random.Random(5)
        shared_text = generate_text(1, 200)
        footer = generate_text(2, 20)
        documents = edge_case_documents()
        for doc_id in rng.sample(range(-50, 50), 60):
            start = rng.randrange(len(shared_text))
            excerpt = shared_text[start : start + rng.choice([30, 45, 49, 50, 51, 200])]
            text = f"{generate_text(doc_id + 100, 10)}{excerpt}#{footer * (doc_id % 3)}"
            documents.append((doc_id, text))
        long_text = dict(documents)[9005]
        documents += [
            (60, "ab" * 400),
            (61, "ba" * 300),
            (62, long_text[100_000:200_000]),
        ]
        documents += [
            (63, shared_text),
            (63, shared_text[::-1] + shared_text),
            (None, shared_text),
            (-99, "é" * 30),
        ]
        result_df = remove_repeats(table(spark, documents), length, **options)
        assert collect_results(result_df) == to_multiset(
            brute_force_substring_dedup(documents, length)
        )

    side_by_side(check)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    documents = [(1, "abcdé"), (2, "xabcdèy"), (3, "ab"), (4, "cdé abab")]
    rows = {
        row.doc_id: row for row in remove_repeats(table(spark, documents), 5).collect()
    }
    assert (bytes(rows[2].kept), rows[2].text) == (b"x\xa8y", "x\ufffdy")
    assert [rows[n].text for n in (1, 3, 4)] == ["abcdé", "ab", "cdé abab"]


def test_handles_duplicate_ids_with_different_text_lengths(spark):
    shared_text = generate_text(1, 20)
    body = generate_text(2, 100)
    documents = [
        (1, shared_text),
        (2, f"{body}#{shared_text}"),
        (2, ""),
        (2, body),
        (2, f"{body}#{shared_text[:9]}"),
    ]
    result_df = remove_repeats(table(spark, documents))
    assert collect_results(result_df) == to_multiset(
        brute_force_substring_dedup(documents, 50)
    )


def test_handles_very_long_periodic_texts(spark):
    documents = [
        (1, "word " * 2_000_000),
        (2, "#" + "word " * 1_000_000),
        (3, "a" * 5_000_000),
    ]
    rows = remove_repeats(table(spark, documents)).select("doc_id", "spans").collect()
    assert dict(rows) == {1: [], 2: [(1, 5_000_001)], 3: []}


def test_handles_high_frequency_passages_repeated_within_a_document(spark):
    footer = generate_text(2, 14)
    separator = "=" * 400
    repetitive_text = f"{footer}{separator}#" * 9 + "ab" * 500 + footer * 30
    documents = [
        (1, footer[20:75] + "#" + "ab" * 25),
        (2, repetitive_text),
        (2, repetitive_text),
        (2, repetitive_text[7:]),
    ]
    documents += [
        (n, f"{generate_text(n, 8)}{footer * (n % 4)}{separator}{'ba' * n}")
        for n in range(3, 40)
    ]
    result_df = remove_repeats(table(spark, documents), crowded_share=0)
    assert collect_results(result_df) == to_multiset(
        brute_force_substring_dedup(documents, 50)
    )


@pytest.mark.parametrize(
    "unit", ["=", "word ", generate_text(2, 14)], ids=["letter", "word", "passage"]
)
def test_hot_key_shuffle_size_does_not_grow_with_periodic_text_length(unit):
    all_hot_router = SimpleNamespace(
        length=50, is_crowded=lambda anchors: np.ones(len(anchors), bool)
    )

    def count_routed_bytes(copies):
        excerpt = {
            "doc_id": [1],
            "digest": [0],
            "start": [0],
            "text": [unit.encode() * copies],
        }
        runs = repeats._Runs(pa.record_batch(excerpt), 50)
        batches = repeats._route_runs(all_hot_router, runs, repeats._HotRunCache())
        return sum(len(text) for batch in batches for text in batch["text"].to_pylist())

    assert 0 < count_routed_bytes(640) == count_routed_bytes(6400)


def test_runtime_with_many_matches_is_comparable_for_long_and_short_documents(spark):
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("m"), (2, 50_000, 160), np.uint8
    )
    # The two halves share 60 of every 160 bytes and use disjoint alphabets for the rest.
    letters[1, :, :60] = letters[0, :, :60]
    letters[1, :, 60:] += 13

    def measure_runtime(n_documents):
        texts = [part.tobytes().decode() for part in letters.reshape(n_documents, -1)]
        df = table(spark, enumerate(texts))
        start_time = time.perf_counter()
        totals = (
            remove_repeats(df)
            .selectExpr("sum(size(spans))", "sum(length(kept))")
            .first()
        )
        assert totals == (50_000, letters.size - 50_000 * 60)
        return time.perf_counter() - start_time

    assert 3 * measure_runtime(1000) > measure_runtime(2)


def test_handles_empty_input(spark):
    assert not remove_repeats(table(spark, [])).collect()


def test_repeated_bytes_query_matches_brute_force(spark, corpus, corpus_texts):
    assert to_multiset(repeated_bytes(spark, corpus)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            corpus_texts, 50
        )
    )
