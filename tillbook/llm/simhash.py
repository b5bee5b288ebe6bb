"""Groups near-duplicate documents by the SimHash (Charikar, 2002) of their word shingles.

Each text is hashed once. Fingerprints are deduplicated before any comparison, and
``hamming_trie`` finds the edges between the distinct fingerprints.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.batches import map_text_column
from tillbook.llm.hamming_trie import BITS, MAX_SUBTRIE_SIZE, find_spanning_edges
from tillbook.llm.rows import document_key, key_documents
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_size: int = MAX_SUBTRIE_SIZE,
) -> DataFrame:
    """Assign a ``fingerprint`` and ``component_id`` to each document (``doc_id``, ``text``).

    Fingerprints are signed longs, connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    A null or blank text has fingerprint zero and is matched like any other. A text shorter than a
    shingle counts as one shingle, long texts are not truncated, and tied bit votes resolve to zero.
    Every input row produces an output row, including duplicates. Rows with null ids can connect
    other rows but never supply the ``component_id``, which is null if all ids in the group are
    null. Empty input produces empty output, and other columns are ignored.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, max_subtrie_size
    )
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_lookup(members, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_size: int = MAX_SUBTRIE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept. Null ids sort last, and a row hash breaks ties.
    Texts are shuffled at most once, and not at all if few enough rows are dropped.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, max_subtrie_size
    )
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    representatives = members.groupBy("root").agg(F.min(sort_key)["key"], F.lit(True))
    key_counts = (
        members.groupBy("key")
        .count()
        .join(representatives.toDF("root", "key", "stays"), "key", "left")
    )
    # Keys to drop entirely, plus retained keys whose rows must be deduplicated.
    affected_keys = staged(
        key_counts.filter("stays IS NULL OR count > 1").select("key", "stays")
    )
    deduped = key_documents(documents).join(affected_keys, "key", "left_anti")
    duplicate_keys = affected_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        duplicates = (
            key_documents(documents)
            .join(staged(duplicate_keys), "key", "left_semi")
            .groupBy("key")
        )
        deduped = deduped.union(
            duplicates.agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))))
        )
    return deduped.select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, max_subtrie_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its component's lowest fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_text_column(
        partial(_compute_fingerprint, shingle_words), "text", "fingerprint bigint"
    )
    hashed = staged(documents.select(document_key(), fingerprint))
    distinct_fingerprints = staged(hashed.select("fingerprint").distinct())
    edges = staged(
        find_spanning_edges(distinct_fingerprints, max_distance, max_subtrie_size)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = hashed.join(roots, "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprint(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return (np.packbits(majority, bitorder="little").view("<i8").item(),)
