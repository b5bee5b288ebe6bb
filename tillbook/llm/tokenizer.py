"""Byte-level BPE using the ``tokenizers`` library, with a cache to avoid re-tokenizing words.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across a split. Some
splits can be detected from the adjacent bytes alone. Texts are split there into pieces, mostly
single words, and each piece's token ids are cached. The result is the same as encoding whole texts.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    to_binary_array,
    slice_by_size,
    flatten_binary_column,
    to_list_array,
    sizes_to_offsets,
    value_lengths,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MEMORY_BYTES = 64 << 20
_PIECES_PER_TEXT = 32
_BYTES_PER_CALL = 1 << 13
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class SharedTokenizer:
    """A tokenizer definition broadcast to the executors. Workers reuse their encoder across tasks.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR``
    environment variable, and only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        _validate_byte_level(json.loads(definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> "PieceEncoder":
        """Get or create this process's encoder, cached for the lifetime of the broadcast value."""
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = PieceEncoder(state["definition"])
        return state["encoder"]


def _validate_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["model"].get("dropout")
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE that leaves texts unchanged"
        )


class PieceEncoder:
    """Encodes text columns, treating special-token strings as ordinary text.

    Caches up to ``memory_bytes`` of pieces. Above that limit it evicts the newer half of the
    cache, which holds the rarer pieces.
    """

    def __init__(self, definition: str, memory_bytes: int = _MEMORY_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory_bytes = memory_bytes
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column of valid UTF-8 into flattened token ids and per-text offsets."""
        data, text_offsets = flatten_binary_column(texts)
        is_split = _find_safe_splits(data)
        is_split[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            first_piece_indices
        ].astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct pieces, tokenizing and caching any misses."""
        if self._known.nbytes > self._memory_bytes:
            self._known = self._known.slice(0, len(self._known) // 2)
        match_indices = pc.index_in(self._known["piece"], pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(match_indices.is_valid())

        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._tokenize(new_pieces)
        new_entries = pa.table([new_pieces, new_ids], schema=self._known.schema)
        self._known = pa.concat_tables([self._known, new_entries])

        order = np.empty(len(pieces), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(pieces))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces, concatenating adjacent ones that the tokenizer is guaranteed to split."""
        data, offsets = flatten_binary_column(pieces)
        is_text_boundary = ~_find_safe_splits(data)[offsets]
        is_text_boundary[::_PIECES_PER_TEXT] = True
        texts = to_binary_array(data, offsets[is_text_boundary]).cast(pa.string())
        ids = []
        for batch_slice in slice_by_size(value_lengths(texts), _BYTES_PER_CALL):
            batch = texts[batch_slice].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
        ids = np.array(ids, np.int32)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, of guaranteed pre-tokenizer splits.

    The regex always splits before a space or line feed that follows a non-whitespace character,
    and before a comma or period that follows an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space_split = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    non_ascii_indices = np.flatnonzero(is_space_split & (prev_bytes > 127))
    is_space_split[
        non_ascii_indices[np.isin(data[non_ascii_indices - 1], _WIDE_SPACE_BYTES)]
    ] = False
    is_letter = ((prev_bytes | 32) >= ord("a")) & ((prev_bytes | 32) <= ord("z"))

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space_split | (
        is_letter & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    )
    return is_split
