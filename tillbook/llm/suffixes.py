"""Depth-limited suffix sorting and minimizer sampling for byte arrays."""

import numpy as np

from tillbook.llm.batches import run_start_mask

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    values = values.view(np.uint64)
    for _ in range(2):
        values = (values ^ (values >> 32)) * _GOLDEN_RATIO
    return values ^ (values >> 32)


class Suffixes:
    """The suffixes of a byte array, indexed by start position."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # Read each suffix's first eight bytes as a big-endian integer to preserve sort order.
        self._heads = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
            np.uint64
        )

    def equal_groups(
        self, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group the given suffixes by their first ``depth`` bytes using an MSD radix sort.

        Each pass sorts every group by its next digit and splits the group where that digit
        changes. A suffix in a singleton group is unique and is dropped. A digit is as many bytes
        as fit in a long alongside the group id.

        Returns the indices into ``positions`` of the remaining suffixes, in sorted order, and
        their group ids. The groups correspond exactly to the duplicated windows.
        """
        indices = np.arange(len(positions))
        group_ids = np.zeros(len(positions), np.uint64)
        offset = 0
        while offset < depth and len(indices):
            width = min(depth - offset, (63 - int(group_ids[-1]).bit_length()) // 8)
            digits = self._heads[offset:][positions[indices]] >> (64 - 8 * width)
            keys = group_ids << (8 * width) | digits
            order = np.argsort(keys, kind="stable")
            is_group_start = run_start_mask(keys[order])
            is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
            indices = indices[order[is_duplicate]]
            group_ids = np.cumsum(is_group_start[is_duplicate], dtype=np.uint64) - 1
            offset += width
        return indices, group_ids.view(np.int64)

    def hashes(self, depth: int) -> np.ndarray:
        """Hash the first ``depth`` bytes of each suffix that is at least that long."""
        count = max(len(self._heads) - depth + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, depth, 8):
            prefixes = self._heads[offset : offset + count]
            excess = offset + 8 - depth
            hashes ^= hashes >> 32
            hashes += prefixes >> (8 * excess) if excess > 0 else prefixes
            hashes *= _GOLDEN_RATIO
        return hashes

    def anchors(self, depth: int) -> np.ndarray:
        """Return the minimizer of each window of ``depth`` bytes.

        The minimizer is the smallest hash among the window's substrings of about half its length.
        Equal windows have equal minimizers, and adjacent windows usually do (Roberts et al.,
        "Reducing storage requirements for biological sequence comparison", 2004).
        """
        width = max((depth - 1) // 2, 1)
        minimizers = self.hashes(width)
        covered = 1
        hashes_per_window = depth - width + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return minimizers
