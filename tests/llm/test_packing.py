import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import to_multiset, edge_case_documents, table
from tillbook.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    pack_pieces,
)
from tillbook.llm.queries import packed_pieces

LENGTHS_SCHEMA = "length bigint"


def naive_best_fit(sizes, capacity):
    """Return the bin loads from best-fit packing, scanning every bin for each item."""
    loads = []
    for size in sizes:
        candidate_bins = [
            index for index, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def validate_sequence_lengths(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sorted lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    sequence_lengths = []
    for pieces in map(sorted, sequences.values()):
        *offsets, total_length = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and total_length <= capacity
        sequence_lengths.append(total_length)
    return sorted(sequence_lengths)


def expected_chunks(tokenizer, documents, eos_id, capacity):
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_matches_naive_implementation(sizes):
    loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20)):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    assert list(loads.values()) == naive_best_fit(sizes, 20)


def test_multilevel_packing_is_within_one_percent_of_single_partition(spark):
    rng = random.Random(1)
    sizes = sorted((int(1000 ** rng.random()) for _ in range(5000)), reverse=True)
    df = table(spark, zip(sizes), LENGTHS_SCHEMA).orderBy("length")
    baseline_lengths = validate_sequence_lengths(
        pack_pieces(df, PackingConfig(1000)).collect(), 1000
    )
    assert baseline_lengths == sorted(naive_best_fit(sizes, 1000))
    multilevel_lengths = validate_sequence_lengths(
        pack_pieces(df, PackingConfig(1000, 200, fan_in=3)).collect(), 1000
    )
    assert sum(multilevel_lengths) == sum(sizes) and len(
        multilevel_lengths
    ) <= 1.01 * len(baseline_lengths)


def test_underfull_bins_merge_on_every_level(spark):
    # Sixteen partitions each fill about a sixteenth of a bin.
    packed_df = pack_pieces(
        table(spark, [(1,)] * 320, LENGTHS_SCHEMA),
        PackingConfig(320, 20, fan_in=2, slack=0),
    )
    assert validate_sequence_lengths(packed_df.collect(), 320) == [320]


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    schema = f"{LENGTHS_SCHEMA}, offset string, item string, size string, bin string"
    df = table(spark, [(size, *"oisb") for size in (None, 0, 4, 4, 6, 6, 10)], schema)
    packed_df = pack_pieces(df, PackingConfig(10))
    assert validate_sequence_lengths(packed_df.collect(), 10) == [10, 10, 10]
    assert to_multiset(packed_df.drop("offset", "sequence_id")) == to_multiset(
        df.drop("offset")
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, library_tokenizer):
    documents = [
        *edge_case_documents(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    sequences = pack_documents(
        table(spark, documents), 7, PackingConfig(64, 1000)
    ).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences)
    assert to_multiset(
        (
            doc_id,
            piece,
            start,
            length,
            bytes(row.ids[4 * offset : 4 * (offset + length)]),
        )
        for row in sequences
        for offset, length, doc_id, piece, start in row.pieces
    ) == to_multiset(expected_chunks(library_tokenizer, documents, 7, 64))


def test_handles_empty_input_and_rejects_oversized_pieces_and_invalid_fan_in(spark):
    assert not pack_documents(table(spark, []), 0).collect()
    with pytest.raises(PythonException, match="from 0 to 10"):
        pack_pieces(table(spark, [(11,)], LENGTHS_SCHEMA), PackingConfig(10))
    with pytest.raises(ValueError):
        PackingConfig(fan_in=1)


def test_packed_pieces_query_uses_no_more_sequences_than_best_fit_decreasing(
    spark, corpus, corpus_texts, library_tokenizer
):
    pieces = list(expected_chunks(library_tokenizer, corpus_texts, 0, 2048))
    rows = packed_pieces(spark, corpus).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*rest, zlib.crc32(ids)) for *rest, ids in pieces
    )
    lengths_desc = sorted((piece[3] for piece in pieces), reverse=True)
    assert len(validate_sequence_lengths(rows, 2048)) <= len(
        naive_best_fit(lengths_desc, 2048)
    )
