"""Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002) for word-level overlap detection.

A seed hashes the words at the 1 positions of a fixed mask and ignores the 0 positions. There are
three kinds. A regular seed match is only a candidate and must be verified against its context. A
long seed covers enough words that a match proves an overlap without verification. The same holds
for a whole-text seed, which hashes every word of a very short text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import to_binary_array, run_start_mask, sizes_to_offsets
from tillbook.llm.words import split_folded_words

_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 27
# Each Bloom filter probe takes its index from the seed's bits, starting at one of these offsets.
_PROBE_SHIFTS = (36, 0, 24, 12)
_SEEDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    Two texts overlap if they share ``window`` consecutive words with at most ``substitutions``
    mismatches. Raises ``ValueError`` if the masks could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11101011",
        "110101101",
        "1100111001",
        "10110010011",
        "11001000111",
    )

    def __post_init__(self) -> None:
        for mask in self.masks:
            if not (
                mask.startswith("1") and mask.endswith("1") and len(mask) <= self.window
            ):
                raise ValueError(
                    f"mask {mask!r} must start and end with 1, and fit the window"
                )
        placements = self.placements.values()
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose words {replaced} were replaced"
                )

    @property
    def places(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def placements(self) -> dict[tuple[int, int], set[int]]:
        """The window offsets hashed by each valid (mask index, start offset) pair."""
        return {
            (mask_idx, start): {start + offset for offset in offsets}
            for mask_idx, offsets in enumerate(self.places)
            for start in range(self.window - offsets[-1])
        }

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def needed(self) -> int:
        """The minimum number of words that must match in a window."""
        return self.window - self.substitutions

    @property
    def long_masks(self) -> np.ndarray:
        """One boolean row per possible match pattern, aligned to the first matching word."""
        offsets = range(self.window)
        gaps = (
            combo
            for n in range(self.substitutions + 1)
            for combo in combinations(offsets[1:], n)
        )
        return np.array([[offset not in gap for offset in offsets] for gap in gaps])


class SeedBloomFilter:
    """Bloom filter on the ``seed`` column, capped at 16 MB. Overfilling only adds false positives."""

    def __init__(self, seeds: DataFrame) -> None:
        target_bits = max(seeds.count(), 1) * _FILTER_BITS_PER_SEED
        num_bits = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
        probes = [
            F.shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        set_bits = (
            seeds.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        table = np.zeros(num_bits // 64, "<i8")
        table[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
        self._table = seeds.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def passing(self, values: np.ndarray) -> np.ndarray:
        """Return the positions of the values that the filter might contain."""
        table = self._table.value
        positions = np.arange(len(values))
        for shift in _PROBE_SHIFTS:
            bits = (values >> shift) & (len(table) * 8 - 1)
            hits = np.flatnonzero(
                (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
            )
            positions, values = positions[hits], values[hits]
        return positions


class HashedWords:
    """A flat array of word hashes, with one window of ``pad_value`` on both sides of each text."""

    def __init__(self, texts: pa.Array, seeds: SpacedSeeds, pad_value: int) -> None:
        padding = np.full(seeds.window, pad_value, np.uint64)
        parts = [padding]
        for text in texts.to_pylist():
            parts += (
                np.fromiter(
                    map(xxh3_64_intdigest, split_folded_words(text)), np.uint64
                ),
                padding,
            )
        self._hashes = np.concatenate(parts)
        self._seeds = seeds
        self.is_word = self._hashes != pad_value
        self.word_counts = np.array([len(part) for part in parts[1::2]])
        self.starts = (
            sizes_to_offsets(self.word_counts + seeds.window)[:-1] + seeds.window
        )

    def masked(self) -> Iterator[tuple[np.ndarray, int]]:
        """For each mask, yield the seed at every position and the offset of its last word."""
        count = len(self._hashes) - self._seeds.window
        max_weight = max(map(len, self._seeds.places))
        hashes_by_rank = [
            self._hashes * factor
            for factor in _generate_hash_multipliers(b"rank", max_weight)
        ]
        for mask_idx, offsets in enumerate(self._seeds.places):
            values = np.full(count, mask_idx, np.uint64)
            for hashes, offset in zip(hashes_by_rank, offsets):
                values += hashes[offset : offset + count]
            yield values.view(np.int64), offsets[-1]

    def unmasked(self, max_length: int) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (whole-text seed at every position, length) for lengths 1 to ``max_length``."""
        values = np.zeros(len(self._hashes) - self._seeds.window, np.uint64)
        for offset, factor in enumerate(
            _generate_hash_multipliers(b"place", max_length)
        ):
            values = values + self._hashes[offset : offset + len(values)] * factor
            yield values.view(np.int64), offset + 1

    def lengthened(
        self, hot_seeds: SeedBloomFilter
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of the long seeds whose regular seeds are all in ``hot_seeds``.

        Any other overlap can still be found through a regular seed that is not hot. Each batch
        holds the long seeds' start positions, hash values and word counts.
        """
        seeds = self._seeds
        is_hot = np.zeros((len(seeds.masks), len(self._hashes)), bool)
        for mask_idx, (values, _) in enumerate(self.masked()):
            is_hot[mask_idx, hot_seeds.passing(values)] = True
        positions = np.flatnonzero(is_hot.any(axis=0) & self.is_word)
        if not len(positions):
            return

        masks = seeds.long_masks.T
        placements = seeds.placements
        mask_indices, shifts = np.array(list(placements)).T
        is_contained = np.array(
            [masks[list(offsets)].all(axis=0) for offsets in placements.values()]
        )
        factors = masks * _generate_hash_multipliers(b"place", seeds.window)[:, None]
        weights = masks.sum(axis=0)
        starts = np.unique(positions[:, None] - np.arange(seeds.lead + 1))
        for batch_starts in np.array_split(
            starts, len(starts) * len(weights) // _SEEDS_PER_BATCH + 1
        ):
            offsets = batch_starts[:, None] + np.arange(seeds.window)
            has_non_hot_seed = (
                ~is_hot[mask_indices, batch_starts[:, None] + shifts] @ is_contained
            )
            window_indices, long_mask_indices = np.nonzero(
                ~(has_non_hot_seed | ~self.is_word[offsets] @ masks)
            )
            values = (self._hashes[offsets] @ factors)[
                window_indices, long_mask_indices
            ]
            yield batch_starts[window_indices], values.view(np.int64), weights[
                long_mask_indices
            ]

    def once_each(
        self, positions: np.ndarray, values: np.ndarray, in_context: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield deduplicated batches of (seed indices, text indices, contexts).

        A context holds the truncated word hashes of all windows that can contain the seed, or is
        empty if ``in_context`` is false. Repeats within a text are dropped; otherwise two periodic
        texts would match at every pair of positions.
        """
        context_offsets = (
            np.arange(-self._seeds.lead, self._seeds.window)
            if in_context
            else np.arange(0)
        )
        for start in range(0, len(positions), _SEEDS_PER_BATCH):
            batch_positions, batch_values = (
                arr[start : start + _SEEDS_PER_BATCH] for arr in (positions, values)
            )
            text_indices = (
                np.searchsorted(
                    self.starts - self._seeds.window, batch_positions, "right"
                )
                - 1
            )
            word_hashes = (
                self._hashes[batch_positions[:, None] + context_offsets]
                .astype("<u4")
                .ravel()
            )
            contexts = to_binary_array(
                word_hashes, np.arange(len(batch_positions) + 1) * len(context_offsets)
            )
            dedup_keys = (
                contexts.dictionary_encode().indices.to_numpy(),
                batch_values,
                text_indices,
            )
            order = np.lexsort(dedup_keys)
            unique_indices = order[
                np.any([run_start_mask(key[order]) for key in dedup_keys], axis=0)
            ]
            yield start + unique_indices, text_indices[unique_indices], contexts.take(
                unique_indices
            )


def _generate_hash_multipliers(salt: bytes, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(salt, seed) | 1 for seed in range(count)], np.uint64
    )
