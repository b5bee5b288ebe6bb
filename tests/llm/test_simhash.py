import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.covering import optimal_num_parts, covering_masks
from tillbook.llm.hamming_trie import find_close_pairs, find_spanning_edges
from tillbook.llm.queries import simhash_groups
from tillbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    majority = ("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
    return int("".join(majority) or "0", 2)


def naive_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_near_duplicates(documents):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    values = {value for _, value in fingerprints}
    components = naive_connected_components(values, pairs_within_distance(values, 4))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def near_duplicate_documents():
    rng, documents = random.Random(2), []
    for cluster in range(8):
        words = generate_text(cluster, 400).split()
        for variant in range(8):
            documents.append((variant * 8 + cluster, " ".join(words)))
            words[rng.randrange(len(words))] = f"changed{variant}"
    return documents + [
        (100, documents[0][1].replace(" ", "\t\n")),
        (101, "Ñ A"),
        (102, "Ñ a"),
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sets(st.frozensets(st.integers(0, 63), max_size=5), min_size=1), min_size=1
    ),
    st.integers(0, 6),
)
def test_trie_traversal_finds_each_close_pair_once(tries, distance):
    tries = [sorted(sum(1 << bit for bit in bits) for bits in trie) for trie in tries]
    leaves = np.array([leaf for trie in tries for leaf in trie], np.uint64)
    pair_batches = find_close_pairs(leaves, np.cumsum([0, *map(len, tries)]), distance)
    actual = [
        pair
        for a, b in pair_batches
        for pair in zip(leaves[a].tolist(), leaves[b].tolist())
    ]
    assert sorted(actual) == sorted(
        pair for trie in tries for pair in pairs_within_distance(trie, distance)
    )


@pytest.mark.parametrize("parts", range(1, 6))
def test_masks_cover_every_four_bit_difference(parts):
    bit_diffs = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], 4)], "u8"
    )
    masks = np.array(covering_masks(range(64), 4, parts), "u8")
    assert ((bit_diffs[:, None] & masks) == 0).any(axis=1).all()


@given(st.sets(st.integers(0, 63), max_size=63), st.integers(0, 10**12))
def test_optimal_masks_cover_any_hamming_distance(flipped_bits, n_values):
    masks = covering_masks(
        range(64), len(flipped_bits), optimal_num_parts(64, len(flipped_bits), n_values)
    )
    assert any(not any(mask >> bit & 1 for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(("n_values", "n_masks"), [(0, 5), (10**7, 10), (10**11, 31)])
def test_subtries_stay_small_as_the_corpus_grows(n_values, n_masks):
    masks = covering_masks(range(64), 4, optimal_num_parts(64, 4, n_values))
    assert len(masks) == n_masks
    assert all(n_values >> mask.bit_count() < 32 for mask in masks)


@pytest.mark.parametrize(
    ("max_subtrie", "parts"), [(60, None), (1024, None), (64, 2), (1024, 1)]
)
def test_splitting_dense_cluster_preserves_connected_components(
    spark, configure, max_subtrie, parts
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    flips = (
        sum(1 << bit for bit in rng.sample(range(64), 3 + n % 4)) for n in range(400)
    )
    values = {(centre ^ flip) - 2**63 for flip in flips}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    expected = naive_connected_components(values, pairs_within_distance(values, 4))
    assert 1 < len(set(expected.values())) < len(values)
    assert (
        naive_connected_components(
            values,
            find_spanning_edges(fingerprints_df, 4, max_subtrie, parts).collect(),
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    documents = near_duplicate_documents() + edge_case_documents()
    rows = find_near_duplicate_groups(table(spark, documents)).collect()
    actual = to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == to_multiset(brute_force_near_duplicates(documents))
    assert {(9002, 0, 9000), (None, 0, 9000)} <= actual.keys()


def test_deduplication_keeps_one_row_per_group(spark):
    documents = near_duplicate_documents() + edge_case_documents()
    df = table(spark, documents)
    deduped_df = drop_near_duplicates(df)
    assignments = zip(documents, brute_force_near_duplicates(documents))
    representatives = [
        row for row, (doc_id, _, component_id) in assignments if doc_id == component_id
    ]
    assert deduped_df.columns == df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        set(representatives)
    )


def test_handles_empty_input(spark):
    assert not find_near_duplicate_groups(table(spark, [])).collect()


def test_simhash_groups_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = [
        (n, f"{value:016x}", component_id)
        for n, value, component_id in brute_force_near_duplicates(corpus_texts)
    ]
    assert to_multiset(simhash_groups(spark, corpus)) == to_multiset(expected)
