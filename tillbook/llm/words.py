"""Tokenizes UTF-8 text into words for comparison, ignoring case and punctuation."""

import re

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import to_binary_array, flatten_binary_column

_ASCII_SEPARATOR_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and Han ideographs.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    r"\U00020000-\U0003ffff]"
)
# Covers every byte of one- and two-byte UTF-8 characters, none of which are in the blocks above.
_BYTES_OF_SHORT_CHARACTERS = bytes(range(0xE0))


def ascii_folded_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.lower().translate(_ASCII_SEPARATOR_TABLE).split()


def split_ascii_folded_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened ``ascii_folded_words`` of a binary column and each text's word count."""
    data, offsets = flatten_binary_column(texts)
    folded = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATOR_TABLE.lower()), np.uint8
    )
    in_word = folded != ord(" ")
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    words = to_binary_array(
        folded[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def split_folded_words(text: bytes) -> list[bytes]:
    """Split text into case-folded alphanumeric tokens, one per character in unspaced scripts."""
    if not text.isascii():
        spaced = _NON_ASCII_SEPARATORS.sub(" ", text.decode(errors="replace"))
        if text.translate(None, _BYTES_OF_SHORT_CHARACTERS):
            spaced = _UNSPACED_SCRIPTS.sub(r" \g<0> ", spaced)
        text = spaced.casefold().encode()
    return ascii_folded_words(text)
