"""Covering LSH bit masks: for a bounded number of bit errors, at least one mask contains none.

The bits are split into parts, each with a dimension d, and the dimensions sum to the maximum error
count plus one. By the pigeonhole principle, some part has fewer than d errors. Each bit in a part
is assigned a non-zero d-bit vector, and each such vector defines a mask: the bits whose vectors
have an odd dot product with it. Any set of fewer than d vectors is orthogonal to some non-zero
vector, whose mask therefore excludes all their bits (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016).

Fewer parts produce more, but wider, masks. For four errors in 64 bits, five parts give 5 masks of
13 bits, two give 10 of 20 bits, and one gives 31 of 33 bits.
"""

from collections.abc import Sequence
from itertools import accumulate, cycle, pairwise

# Approximate cost of shuffling and sorting one value, measured in pairwise comparisons.
_SHUFFLE_COST = 32
# Above this dimension, a part has more vectors than a long has bits, making some masks narrow.
_MAX_DIMENSION = 6


def covering_masks(bits: Sequence[int], max_errors: int, n_parts: int) -> list[int]:
    """Build unsigned masks over the positions in ``bits``, using 1 to ``max_errors + 1`` parts."""
    dimensions = _part_dimensions(max_errors, n_parts)
    cum_weights = [0, *accumulate(map(_bits_per_mask_bit, dimensions))]
    part_bounds = pairwise(
        round(len(bits) * weight / cum_weights[-1]) for weight in cum_weights
    )
    masks = set()
    for dimension, (start, stop) in zip(dimensions, part_bounds):
        vectors = range(1, 1 << dimension)
        for vector in vectors:
            bit_vectors = zip(bits[start:stop], cycle(vectors))
            masks.add(
                sum(
                    1 << bit
                    for bit, bit_vector in bit_vectors
                    if (bit_vector & vector).bit_count() % 2
                )
            )
    return sorted(masks)


def optimal_num_parts(n_bits: int, max_errors: int, n_values: int) -> int:
    """Return the cheapest number of parts for grouping and comparing ``n_values`` random values."""

    def estimate_cost(n_parts: int) -> float:
        dimensions = _part_dimensions(max_errors, n_parts)
        n_masks = sum((1 << dimension) - 1 for dimension in dimensions)
        mask_width = n_bits / sum(map(_bits_per_mask_bit, dimensions))
        return n_masks * (_SHUFFLE_COST + n_values / 2**mask_width)

    return min(
        range(max_errors // _MAX_DIMENSION + 1, max_errors + 2), key=estimate_cost
    )


def _part_dimensions(max_errors: int, n_parts: int) -> list[int]:
    return [len(range(part, max_errors + 1, n_parts)) for part in range(n_parts)]


def _bits_per_mask_bit(dimension: int) -> float:
    """Return a part's bit allocation weight, chosen so all masks have roughly equal width."""
    return ((1 << dimension) - 1) / (1 << dimension - 1)
