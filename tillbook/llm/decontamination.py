"""Detects benchmark passages in training documents, tolerating some word substitutions.

Documents are joined to the benchmark on spaced ``seeds``, and each hit is verified by comparing
its context word by word. Almost all corpus seeds have no match, so a bounded-size Bloom filter
drops them map-side and only the hits are shuffled.

Join fan-out per hit is bounded regardless of how many items share a prompt. Items with the same
seed and context are collapsed into one row, called a group. A seed that still has too many groups
is a hot key (``crowded``). It is replaced on both sides of the join by long seeds covering the
overlaps that no other seed would find. Each long seed has a single group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import chunks, flatten_binary_column, to_utf8_bytes
from tillbook.llm.rows import KEY_TYPE, document_key, key_documents
from tillbook.llm.seeds import HashedWords, SeedBloomFilter, SpacedSeeds
from tillbook.operators.joins import join_lookup
from tillbook.sources.scratch import staged

MAX_GROUPS = 16
# Padding sentinels for positions outside a text. They differ so padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
_BYTES_PER_BATCH = 1 << 18
# "proves" is the number of matching words guaranteed by a hit on a long or whole-item seed.
# It is 0 for regular seeds, which carry their context for verification instead.
_ITEM_SEEDS_SCHEMA = (
    "seed bigint, item_words binary, proves bigint, item_id bigint, copies bigint"
)
_GROUP_TYPE = "struct<n_items: bigint, digest: bigint, item_id: bigint>"


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_groups: int = MAX_GROUPS,
) -> DataFrame:
    """Flag each document (``doc_id``, ``text``) that overlaps a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``contaminated``, the number of
    overlapping items (``n_items``), the best match's ``item_id`` (the lowest on ties) and the
    ``equal_words`` in its best window. Case and punctuation are ignored. In scripts written without
    spaces, each character counts as a word.

    Items with fewer words than the per-window match threshold must match exactly and in full. This
    applies even to single words, so exclude bare answers such as "yes" from the benchmark. Null or
    empty texts never match, and long texts are not truncated. Each row is evaluated on its own
    text, including duplicates and rows with a null id. Items sharing an id, including null, count
    as one. An empty benchmark flags nothing, empty input returns no rows, and extra columns are
    ignored. Seeds with more than ``max_groups`` groups are treated as hot keys, which affects
    performance but not the result.
    """
    index = BenchmarkIndex(benchmark, seeds, max_groups)
    best_match = F.min(F.struct((-F.col("equal_words")).alias("rank"), "group.item_id"))
    groups = F.sort_array(F.collect_set("group"), asc=False).alias("groups")
    matches = staged(
        index.overlaps(documents)
        .groupBy("key")
        .agg(groups, best_match.alias("closest"))
    )
    return (
        documents.select(document_key())
        .join(index.with_item_counts(matches), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            F.coalesce(-F.col("closest.rank"), F.lit(0)).alias("equal_words"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = staged(
        BenchmarkIndex(benchmark, seeds).overlaps(documents).select("key").distinct()
    )
    return (
        key_documents(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


class BenchmarkIndex:
    """Inverted index from benchmark seeds to item groups.

    Each ``group`` holds its item count, a digest of its item ids, and its lowest item id.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        seeds: SpacedSeeds = SpacedSeeds(),
        max_groups: int = MAX_GROUPS,
    ) -> None:
        items = _deduplicate_items(benchmark)
        entries = staged(
            items.mapInArrow(
                partial(_generate_item_seeds, seeds), _ITEM_SEEDS_SCHEMA
            ).distinct()
        )
        longest_whole = entries.agg(F.max("proves")).first()[0] or 0
        regular_by_seed = entries.filter("proves = 0").groupBy("seed")
        context_counts = regular_by_seed.agg(
            F.count_distinct("item_words").alias("groups")
        )
        hot_seeds = staged(context_counts.filter(F.col("groups") > max_groups))
        hot_seed_filter = None
        if not hot_seeds.isEmpty():
            hot_seed_filter = SeedBloomFilter(hot_seeds)
            long_entries = items.mapInArrow(
                partial(_generate_long_item_seeds, seeds, hot_seed_filter),
                _ITEM_SEEDS_SCHEMA,
            )
            entries = staged(
                entries.join(hot_seeds, "seed", "left_anti").union(
                    long_entries.distinct()
                )
            )

        min_item_id = F.when(F.count("item_id") == F.count("*"), F.min("item_id"))
        group = F.struct(
            F.sum("copies"), F.bit_xor(F.xxhash64("item_id")), min_item_id
        ).cast(_GROUP_TYPE)
        postings = entries.groupBy("seed", "item_words", "proves").agg(
            group.alias("group")
        )
        self._seeds = seeds
        self._entries = entries
        self._postings = staged(postings)
        known_seed_filter = SeedBloomFilter(self._postings)
        self._probe = partial(
            _generate_document_seeds,
            seeds,
            known_seed_filter,
            hot_seed_filter,
            longest_whole,
        )

    def hits(self, documents: DataFrame) -> DataFrame:
        """Join each document seed to the benchmark groups that share it."""
        texts = documents.select(document_key(), to_utf8_bytes("text").alias("text"))
        probes = texts.mapInArrow(
            self._probe, f"seed bigint, key {KEY_TYPE}, words binary"
        )
        # A broadcast join would run hashing and verification in one task, with two Python workers.
        return probes.join(self._postings.hint("merge"), "seed")

    def overlaps(self, documents: DataFrame) -> DataFrame:
        """Return the verified ``hits`` as document ``key``, ``group`` and ``equal_words``."""
        schema = f"key {KEY_TYPE}, group {_GROUP_TYPE}, equal_words bigint"
        return self.hits(documents).mapInArrow(
            partial(_verify_hits, self._seeds), schema
        )

    def with_item_counts(self, matches: DataFrame) -> DataFrame:
        """Add ``n_items``, the distinct item count across each row's ``groups`` (largest first).

        Only items outside the largest group are enumerated, once per distinct set of groups. This
        counts the items that share a prompt without joining each of them to every document.
        """
        postings = self._postings.select("seed", "item_words", "group.digest")
        members = self._entries.join(
            postings.dropDuplicates(["digest"]), ["seed", "item_words"]
        )
        members = staged(
            members.select("digest", F.xxhash64("item_id").alias("item"), "copies")
        )

        matches = matches.withColumn("blend", F.xxhash64("groups"))
        other_digests = F.slice("groups.digest", 2, F.size("groups"))
        group_pairs = matches.select(
            "blend", F.col("groups")[0]["digest"], F.explode(other_digests)
        )
        group_pairs = group_pairs.toDF("blend", "largest", "digest").distinct()
        items_outside_largest = (
            group_pairs.select("largest", "digest")
            .distinct()
            .join(members, "digest")
            .join(
                members.withColumnRenamed("digest", "largest"),
                ["largest", "item"],
                "left_anti",
            )
        )
        extra_items = group_pairs.join(
            items_outside_largest, ["largest", "digest"]
        ).select("blend", "item", "copies")
        extra_counts = (
            extra_items.distinct()
            .groupBy("blend")
            .agg(F.sum("copies").alias("further"))
        )
        n_items = F.col("groups")[0]["n_items"] + F.coalesce("further", F.lit(0))
        return join_lookup(matches, extra_counts, ["blend"]).withColumn(
            "n_items", n_items
        )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items with identical texts, keeping the lowest id and a count of ``copies``."""
    # Wrap the id in a struct to make grouping, ordering and joining null-safe.
    item = F.struct(F.col("item_id").cast("bigint").alias("item_id")).alias("item")
    texts = benchmark.select(item, to_utf8_bytes("text").alias("text")).distinct()
    canonical_items = (
        texts.groupBy("item")
        .agg(F.bit_xor(F.xxhash64("text")).alias("digest"))
        .groupBy("digest")
        .agg(F.min("item").alias("item"), F.count("*").alias("copies"))
    )
    return texts.join(canonical_items, "item").select("item.item_id", "copies", "text")


def _generate_item_seeds(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in chunks(batches, "text", _BYTES_PER_BATCH):
        words = HashedWords(items["text"], seeds, _BEYOND_ITEM)
        counts = words.word_counts
        long_item_positions = np.flatnonzero(words.is_word)[
            np.repeat(counts >= seeds.needed, counts)
        ]
        for hashes, last_offset in words.masked():
            starts = long_item_positions[
                words.is_word[long_item_positions + last_offset]
            ]
            yield from _entries(
                items, words, starts, hashes[starts], np.zeros_like(starts)
            )
        for hashes, length in words.unmasked(seeds.needed - 1):
            starts = words.starts[counts == length]
            yield from _entries(
                items, words, starts, hashes[starts], np.full_like(starts, length)
            )


def _generate_long_item_seeds(
    seeds: SpacedSeeds, crowded: SeedBloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in chunks(batches, "text", _BYTES_PER_BATCH):
        words = HashedWords(items["text"], seeds, _BEYOND_ITEM)
        for long_seeds in words.lengthened(crowded):
            yield from _entries(items, words, *long_seeds)


def _entries(
    items: pa.RecordBatch,
    words: HashedWords,
    starts: np.ndarray,
    hashes: np.ndarray,
    guaranteed_matches: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for unique_idx, row_idx, contexts in words.once_each(
        starts, hashes, in_context=not guaranteed_matches.any()
    ):
        seed_cols = {
            "seed": hashes[unique_idx],
            "item_words": contexts,
            "proves": guaranteed_matches[unique_idx],
        }
        yield pa.record_batch(
            seed_cols | {c: items[c].take(row_idx) for c in ("item_id", "copies")}
        )


def _generate_document_seeds(
    seeds: SpacedSeeds,
    known: SeedBloomFilter,
    crowded: SeedBloomFilter | None,
    longest_whole: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches, "text", _BYTES_PER_BATCH):
        words = HashedWords(documents["text"], seeds, _BEYOND_DOCUMENT)
        for starts, hashes, in_context in _filter_known_seeds(
            words, known, crowded, longest_whole
        ):
            for unique_idx, row_idx, contexts in words.once_each(
                starts, hashes, in_context
            ):
                keys = documents["key"].take(row_idx)
                yield pa.record_batch(
                    {"seed": hashes[unique_idx], "key": keys, "words": contexts}
                )


def _filter_known_seeds(
    words: HashedWords,
    known: SeedBloomFilter,
    crowded: SeedBloomFilter | None,
    longest_whole: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield ``(starts, hashes, is_regular)`` for the seeds that pass the Bloom filter."""
    regular_seeds = []
    for hashes, _ in words.masked():
        starts = known.passing(hashes)
        regular_seeds.append((starts, hashes[starts]))
    yield *np.concatenate(regular_seeds, axis=1), True
    for hashes, _ in words.unmasked(longest_whole):
        starts = known.passing(hashes)
        yield starts, hashes[starts], False
    for starts, hashes, _ in words.lengthened(crowded) if crowded else ():
        hit_idx = known.passing(hashes)
        yield starts[hit_idx], hashes[hit_idx], False


def _verify_hits(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hits in batches:
        match_counts = hits["proves"].to_numpy().copy()
        if len(unverified := hits.filter(match_counts == 0)):
            doc_words, item_words = (
                flatten_binary_column(unverified[c])[0].view("<u4")
                for c in ("words", "item_words")
            )
            is_match = (doc_words == item_words).reshape(-1, seeds.lead + seeds.window)
            windows = sliding_window_view(is_match, seeds.window, axis=1)
            max_counts = windows.sum(axis=2).max(axis=1)
            match_counts[match_counts == 0] = np.where(
                max_counts >= seeds.needed, max_counts, 0
            )
        yield hits.select(["key", "group"]).append_column(
            "equal_words", match_counts
        ).filter(match_counts > 0)
