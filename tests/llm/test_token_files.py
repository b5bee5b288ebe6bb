import heapq
import zlib
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.huffman import (
    IDS_PER_BLOCK,
    EncodedSequences,
    HuffmanCode,
    compute_code_lengths,
)
from tillbook.llm.queries import token_stream
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizer import PieceEncoder, SharedTokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000.,'!aZ9é日\U0001f600\x00",
    *("  ", "'s", "'ll", " the", "\n\n", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file):
    return PieceEncoder(tokenizer_file.read_text(encoding="utf-8"), memory_bytes=2000)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_piece_encoder_matches_library_tokenizer(
    forgetful_encoder, library_tokenizer, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.binary()))
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        SharedTokenizer(spark, str(tokenizer_file.with_name("word_bpe_49k.json")))


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=7), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, limit):
    lengths = compute_code_lengths(np.array(counts), limit)
    optimal_cost = min(
        np.dot(sorted(counts, reverse=True), candidate)
        for candidate in combinations_with_replacement(range(1, limit + 1), len(counts))
        if sum(0.5**length for length in candidate) <= 1
    )
    assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert np.dot(counts, lengths) == optimal_cost


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 1000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.dot(counts, compute_code_lengths(counts, 24)) == cost
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 8)


def test_encoded_bits_match_canonical_huffman_code():
    # The codes are 7: 0, 3: 10, 5: 110 and 9: 111.
    code = HuffmanCode(np.array([9, 3, 5, 7]), np.array([3, 2, 3, 1]))
    encoded = code.encode(np.array([7, 3, 5, 9, 3]), np.array([4, 1]))
    assert encoded.byte_offsets.tolist() == [0, 2, 3]
    assert encoded.data[:3].tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]


@pytest.mark.parametrize(("symbols", "limit"), [(1, 1), (2, 1), (40, 6), (40, 24)])
def test_blocks_decode_independently(symbols, limit):
    ids = np.random.default_rng(2).integers(0, symbols, 1000)
    code = HuffmanCode(
        np.arange(symbols), compute_code_lengths(2 ** np.arange(symbols), limit)
    )
    encoded = code.encode(
        ids,
        np.array([3 * IDS_PER_BLOCK, 1, IDS_PER_BLOCK + 1, 998 - 4 * IDS_PER_BLOCK]),
    )
    assert code.decode(encoded).tolist() == ids.tolist()

    corrupted = encoded.data.copy()
    corrupted[: encoded.checkpoints[2] // 8] = 255
    third_block = EncodedSequences(
        corrupted,
        encoded.byte_offsets[:2],
        encoded.checkpoints[2:3],
        np.array([IDS_PER_BLOCK]),
    )
    assert (
        code.decode(third_block).tolist()
        == ids[2 * IDS_PER_BLOCK : 3 * IDS_PER_BLOCK].tolist()
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, library_tokenizer, end_id
):
    documents = [
        (50 - n * 7 % 101, generate_text(n, 300)) for n in range(101)
    ] + edge_case_documents(70)
    documents.append((2**63 - 1, "<|endoftext|>"))
    write_token_files(
        table(spark, documents), str(tmp_path), end_id, tokens_per_file=50_000
    )

    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == to_multiset(
        (doc_id, *library_tokenizer.encode(text or "").ids, end_id)
        for doc_id, text in documents
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected_doc_ids = [None, None, *sorted(n for n, _ in documents if n is not None)]
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    assert [row.doc_id for row in rows] == expected_doc_ids and len(files) > 2
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == expected_doc_ids

    filtered_rows = read_token_files(
        spark, str(tmp_path), F.col("doc_id") == 3
    ).collect()
    assert filtered_rows == [row for row in rows if row.doc_id == 3]


@pytest.mark.parametrize("hot_id", [None, 0])
def test_skewed_doc_id_is_split_across_files(
    spark, tmp_path, library_tokenizer, hot_id
):
    documents = [(hot_id, generate_text(n % 2, 100)) for n in range(300)] + [
        (-1, "low"),
        (1, "high"),
    ]
    write_token_files(table(spark, documents), str(tmp_path), 2, tokens_per_file=4000)

    file_tables = [
        pq.read_table(file)
        for file in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    stored = pa.concat_tables(file_tables).to_pydict()
    assert max(map(len, file_tables)) < 75
    assert stored["doc_id"] == sorted(
        stored["doc_id"], key=lambda n: (n is not None, n)
    )
    assert stored["start"] == [0, *accumulate(stored["n_tokens"][:-1])]
    rows = read_token_files(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == to_multiset(
        (doc_id, *library_tokenizer.encode(text).ids, 2) for doc_id, text in documents
    )


def test_write_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), 2)
    assert not read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(AnalysisException):
        write_token_files(table(spark, [(1, "text")]), str(tmp_path), 2)


def test_token_stream_matches_reference_on_sample_corpus(
    spark, corpus, corpus_texts, library_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts):
        ids = np.array([*library_tokenizer.encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert to_multiset(token_stream(spark, corpus)) == to_multiset(expected)
