"""Canonical, length-limited Huffman coding of token ids, vectorized with NumPy.

Codes are written most significant bit first, and every sequence is byte-aligned. The bit offset of
every ``IDS_PER_BLOCK``-th id is stored as a checkpoint, so blocks can be decoded independently.
The decoder advances all blocks of a batch in lockstep, with one table lookup per id.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.batches import run_start_mask, sizes_to_offsets, concat_ranges

IDS_PER_BLOCK = 128
# A code and the seven bits that may precede it in its first byte must fit in 32 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the optimal code length for each count, subject to ``max_length``.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts are tied, the
    earlier entry never gets the shorter code.
    """
    if not 1 <= max_length <= MAX_CODE_BITS or len(counts) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(counts)} ids with a length limit of {max_length} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages, leaf_masks = counts[:0], []
    for _ in range(max_length):
        items = np.concatenate([counts[order], packages])
        item_order = np.argsort(items, kind="stable")
        leaf_masks.append(item_order < len(counts))
        packages = items[item_order[:-1:2]] + items[item_order[1::2]]

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class EncodedSequences(NamedTuple):
    """A batch of encoded sequences. Checkpoints are bit offsets from the start of each sequence."""

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    sizes: np.ndarray


def count_blocks(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks, and therefore checkpoints, for each sequence size."""
    return -(-sizes // IDS_PER_BLOCK)


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids = ids[order].astype(np.int64)
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        # Each code fills every lookup table entry whose index has that code as a prefix.
        entry_counts = 1 << (self._width - lengths)
        self._table = np.repeat((ids << 8 | lengths).astype(np.uint32), entry_counts)

        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._lengths[ids] = lengths
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._codes[ids] = sizes_to_offsets(entry_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> EncodedSequences:
        """Encode one or more concatenated sequences. Every sequence must be non-empty."""
        ids = ids.astype(np.intp)
        seq_offsets = sizes_to_offsets(sizes)
        widths = self._lengths[ids]
        padding = -np.add.reduceat(widths, seq_offsets[:-1], dtype=np.uint8) % 8
        widths[seq_offsets[1:] - 1] += padding
        bit_offsets = sizes_to_offsets(widths)

        # Shift each code into a 64-bit window aligned to the 32-bit word in which it starts.
        # Codes do not overlap, so summing those that start in one word is a bitwise OR.
        shifted_codes = self._codes[ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        sums = np.add.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)

        block_counts = count_blocks(sizes)
        seq_starts = np.repeat(seq_offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[seq_starts + concat_ranges(0, block_counts) * IDS_PER_BLOCK]
            - bit_offsets[seq_starts]
        )
        return EncodedSequences(
            words.astype(">u4").view(np.uint8),
            bit_offsets[seq_offsets] >> 3,
            checkpoints,
            sizes,
        )

    def decode(self, encoded: EncodedSequences) -> np.ndarray:
        """Decode all sequences and return their concatenated ids."""
        block_counts = count_blocks(encoded.sizes)
        bit_offsets = (
            np.repeat(encoded.byte_offsets[:-1] * 8, block_counts) + encoded.checkpoints
        )
        padded = np.concatenate([encoded.data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(encoded.data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        # A partial block reads past its end. The extra values are discarded below.
        entries = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._width), out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & 0xFF

        remaining = (
            np.repeat(encoded.sizes, block_counts)
            - concat_ranges(0, block_counts) * IDS_PER_BLOCK
        )
        return entries.T[np.arange(IDS_PER_BLOCK) < remaining[:, None]] >> 8
