"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Each node fixes the bits shared by all of its leaves, so deeper nodes fix more bits. Nodes are
traversed in pairs. Every bit that the two fix to different values adds to their distance, and the
pair is pruned, along with its descendants, once that exceeds the maximum.

To distribute the traversal, one trie is built per ``covering`` mask, with the masked bits at the
top. Matching fingerprints agree on all bits of at least one mask, so they share a subtrie in that
trie, and each subtrie can be joined independently. Larger inputs use wider masks to keep subtries
small. A subtrie that is still too large is split again on the bits that vary among its members.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import run_start_mask, sizes_to_offsets, rebatch_by_group
from tillbook.llm.covering import optimal_num_parts, covering_masks
from tillbook.sources.scratch import staged

BITS = 64
MAX_SUBTRIE_SIZE = 1024
_SUBTRIE_KEY = ["mask", "prefix"]
# Expected sample size for a subtrie at the size limit, when sampling to detect oversized subtries.
_PROBED_MEMBERS = 32
_PAIRS_PER_STEP = 1 << 15
_ALL_BITS = ~np.uint64(0)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_subtrie_size: int = MAX_SUBTRIE_SIZE,
    n_parts: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of the similarity graph.

    ``fingerprints`` holds distinct longs in ``fingerprint``. Two are adjacent if they differ in at
    most ``max_distance`` bits. Each subtrie's edges are reduced locally to a spanning forest, so
    even a dense subtrie emits fewer edges than it has members.

    ``max_subtrie_size`` is the approximate size above which a subtrie is split. ``n_parts`` is
    passed to ``covering_masks`` and is derived from the fingerprint count by default. Neither
    affects the connected components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    n_parts = n_parts or optimal_num_parts(BITS, max_distance, fingerprints.count())
    level_dfs = _partition_into_subtries(
        fingerprints, max_distance, max_subtrie_size, n_parts
    )
    # A single long is the fastest sort key. A hash collision only merges two subtries' traversals.
    return (
        reduce(DataFrame.union, level_dfs)
        .select(F.xxhash64(*_SUBTRIE_KEY).alias("subtrie"), "fingerprint")
        .repartition("subtrie")
        .sortWithinPartitions("subtrie")
        .mapInArrow(partial(_join_subtries, max_distance), "a bigint, b bigint")
    )


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_subtrie_size: int, n_parts: int
) -> Iterator[DataFrame]:
    """Yield, for each level, the members of the subtries that need no further splitting.

    A subtrie holds the fingerprints whose bits under ``mask`` equal ``prefix``. A sampled size
    estimate is enough, since all members are joined whether or not the subtrie is split first.
    """

    @F.arrow_udf("array<bigint>")
    def get_block_masks(varying_bits: pa.Array) -> pa.Array:
        positions = (
            [n for n in range(BITS) if bits >> n & 1]
            for bits in varying_bits.to_pylist()
        )
        block_masks = [
            _get_signed_masks(bits, max_distance, max_distance + 1)
            for bits in positions
        ]
        return pa.array(block_masks, pa.list_(pa.int64()))

    initial_masks = F.lit(_get_signed_masks(range(BITS), max_distance, n_parts)).cast(
        "array<bigint>"
    )
    empty_mask = F.lit(0).cast("bigint")
    pending_df = fingerprints.select(
        "fingerprint", empty_mask.alias("mask"), initial_masks.alias("blocks")
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    sample_modulus = max(max_subtrie_size // _PROBED_MEMBERS, 1)
    while True:
        members_df = (
            pending_df.select("fingerprint", "mask", F.explode("blocks").alias("block"))
            .select(
                "fingerprint", F.col("mask").bitwiseOR(F.col("block")).alias("mask")
            )
            .withColumn("prefix", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized_df = staged(
            members_df.filter(F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0)
            .groupBy(*_SUBTRIE_KEY)
            .agg(
                (F.count("*") * sample_modulus).alias("size"),
                varying_bits.alias("varying"),
            )
            .filter(
                (F.col("size") > max_subtrie_size)
                & (F.bit_count("varying") > max_distance)
            )
        )
        if oversized_df.isEmpty():
            yield members_df
            return
        yield members_df.join(oversized_df, _SUBTRIE_KEY, "left_anti").select(
            members_df.columns
        )
        split_masks_df = oversized_df.select(
            *_SUBTRIE_KEY, get_block_masks("varying").alias("blocks")
        )
        pending_df = staged(members_df.join(split_masks_df, _SUBTRIE_KEY))


def _get_signed_masks(
    bit_positions: Sequence[int], max_distance: int, n_parts: int
) -> list[int]:
    """Return the ``covering_masks`` as signed longs."""
    return (
        np.array(covering_masks(bit_positions, max_distance, n_parts), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _join_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "subtrie"):
        leaves, offsets = _build_tries(batch)
        values, value_indices = np.unique(leaves.view(np.int64), return_inverse=True)
        roots = np.arange(len(values))
        for a, b in find_close_pairs(leaves, offsets, max_distance):
            _union_sets(roots, value_indices[a], value_indices[b])
        is_non_root = roots != np.arange(len(values))
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots[is_non_root]]}
        )


def _build_tries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves and offsets for ``find_close_pairs``, skipping single-leaf subtries."""
    subtrie_ids = batch["subtrie"].to_numpy()
    leaves = batch["fingerprint"].to_numpy().view(np.uint64)
    leaves = leaves[np.lexsort((leaves, subtrie_ids))]
    is_subtrie_start = run_start_mask(subtrie_ids)
    is_distinct = is_subtrie_start | run_start_mask(leaves)
    leaves = leaves[is_distinct]
    is_subtrie_start = is_subtrie_start[is_distinct]
    sizes = np.diff(np.flatnonzero(is_subtrie_start), append=len(leaves))
    return leaves[np.repeat(sizes > 1, sizes)], sizes_to_offsets(sizes[sizes > 1])


def find_close_pairs(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for leaves of the same trie that are within ``max_distance``.

    Consecutive ``offsets`` delimit one trie's leaves, which must be distinct and sorted ascending.
    Any two leaves diverge at exactly one node, so traversal starts from every pair of siblings.
    """
    node_bits, fixed_masks, children = _build_trie_nodes(leaves, offsets)
    stack = [children]
    while stack:
        a, b = stack.pop()
        within_distance = (
            np.bitwise_count(
                (node_bits[a] ^ node_bits[b]) & fixed_masks[a] & fixed_masks[b]
            )
            <= max_distance
        )
        lower = np.minimum(a, b)[within_distance]
        higher = np.maximum(a, b)[within_distance]
        is_leaf_pair = higher < len(leaves)
        yield lower[is_leaf_pair], higher[is_leaf_pair]

        next_nodes = children.take(higher[~is_leaf_pair] - len(leaves), axis=1)
        pairs = np.stack([np.tile(lower[~is_leaf_pair], 2), next_nodes.ravel()])
        for start in range(0, pairs.shape[1], _PAIRS_PER_STEP):
            stack.append(pairs[:, start : start + _PAIRS_PER_STEP])


def _build_trie_nodes(
    leaves: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build path-compressed tries bottom-up, numbering the leaves before the internal nodes.

    Returns the bits of a representative leaf for each node, the mask of each node's fixed bits,
    and the two children of each internal node.
    """
    node_bits = np.tile(leaves, 2)
    fixed_masks = np.full(2 * len(leaves), _ALL_BITS)
    roots = np.arange(len(leaves))
    n_nodes = len(leaves)
    children = [np.empty((2, 0), np.int64)]
    # Leaves that diverge nearer the root have larger gaps. Halve them so trie boundaries are largest.
    gaps = np.append((leaves ^ np.roll(leaves, 1)) >> 1, _ALL_BITS)
    gaps[offsets] = _ALL_BITS
    while len(siblings := np.flatnonzero(gaps[1:-1] < np.minimum(gaps[:-2], gaps[2:]))):
        left, right = roots[siblings], roots[siblings + 1]
        parents = roots[siblings] = np.arange(n_nodes, n_nodes + len(siblings))
        node_bits[parents] = node_bits[left]
        fixed_masks[parents] = (
            fixed_masks[left]
            & fixed_masks[right]
            & ~(node_bits[left] ^ node_bits[right])
        )
        children.append(np.stack([left, right]))
        n_nodes += len(parents)
        roots = np.delete(roots, siblings + 1)
        gaps = np.delete(gaps, siblings + 1)
    return node_bits, fixed_masks, np.hstack(children)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place, so ``roots`` maps each node to its set's smallest member."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
