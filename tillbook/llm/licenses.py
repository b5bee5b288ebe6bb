"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. The
join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Words
are ranked by corpus-wide block frequency, rarest first. A block and a template with enough overlap
must share a word in their prefixes, so only the prefixes are joined and common words never become
join keys. Length and positional filters then prune more candidate pairs before the overlap is
computed. None of the filters introduces false negatives.

A block is a paragraph. It ends at a line with no words or at a line that ends a sentence, so a
notice wrapped over several lines stays in one block. Related licences have nearly identical
notices, so a match is superseded by a more specific one that covers all of its words.

Licence names are too short for set similarity and must match as consecutive words.
"""

import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_text_column
from tillbook.llm.license_notices import NAMES, PHRASES, TEMPLATES
from tillbook.llm.rows import document_key
from tillbook.llm.words import ascii_folded_words
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import staged

_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\n\x80-\xff]*\n))")
_SCAN_SCHEMA = (
    "n_words bigint, places array<struct<start: bigint, label: string>>, names array<string>, "
    "blocks array<struct<start: bigint, tokens: array<int>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    names: Mapping[str, str] = NAMES,
) -> DataFrame:
    """Find the licences that each document (``doc_id``, ``text``) names or quotes.

    Returns ``doc_id``, ``n_words``, the ``places`` (``start``, ``label``) where ``phrases`` occur,
    and all ``matches`` (``start``, ``label``, ``containment``) between blocks and ``templates``
    (label, text). ``start`` is a zero-based word offset. ``labels`` is the sorted union of the
    labels of the phrases, the longest of the ``names`` at each offset, and the matches that are
    not superseded. ``score`` is 1 if a phrase or name is found, otherwise the maximum containment,
    or 0 if nothing matches.

    The threshold is inclusive, and a block may match several templates. Null text is treated as
    empty and yields empty lists. Texts are never truncated. Each row is scanned independently,
    including duplicates and rows with a null id. Empty input returns no rows, and other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0, and 1 at most")
    scanner = _LicenseScanner(templates, phrases, names)
    scanned = staged(
        documents.select(
            document_key(), map_text_column(scanner.scan, "text", _SCAN_SCHEMA)
        )
    )
    blocks = scanned.select("key", F.inline("blocks"))
    matches = F.collect_set(F.struct("start", "label", "containment")).alias("matches")
    best_matches = _keep_most_specific(
        F.collect_set(F.struct("label", "containment", "shared"))
    )
    document_matches = (
        _containment_join(blocks, scanner.templates, Fraction(str(threshold)))
        .groupBy("key", "start")
        .agg(matches, best_matches["label"].alias("quoted"))
        .groupBy("key")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("matches", "quoted")
            )
        )
    )
    exact_labels = F.array_union("places.label", "names")
    labels = F.array_sort(F.array_union(exact_labels, F.coalesce("quoted", F.array())))
    score = F.greatest(
        F.array_max("matches.containment"), (F.size(exact_labels) > 0).cast("double")
    )
    return (
        scanned.join(document_matches, "key", "left")
        .withColumn("matches", F.coalesce(F.sort_array("matches"), F.array()))
        .withColumns({"labels": labels, "score": score})
        .select("key.doc_id", "n_words", "places", "matches", "labels", "score")
    )


class _LicenseScanner:
    """Extracts phrase and name matches from a text and encodes its blocks as template token ids.

    Other words cannot contribute to an overlap, so the rest of the text is never shuffled.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Mapping[str, str],
        names: Mapping[str, str],
    ) -> None:
        tokenized_templates = [
            (label, ascii_folded_words(text.encode())) for label, text in templates
        ]
        self._phrases, self._names = (
            [
                (label, ascii_folded_words(text.encode()))
                for text, label in labels_by_text.items()
            ]
            for labels_by_text in (phrases, names)
        )
        patterns = [
            words for _, words in tokenized_templates + self._phrases + self._names
        ]
        if not all(patterns):
            raise ValueError("every template, phrase and name needs a word")
        self._vocabulary = set().union(*patterns)
        template_words = sorted(
            {word for _, words in tokenized_templates for word in words}
        )
        self._numbers = {word: token_id for token_id, word in enumerate(template_words)}
        self.templates = [
            (label, self._tokens(set(words))) for label, words in tokenized_templates
        ]

    def _tokens(self, words: set[bytes]) -> list[int]:
        return sorted(self._numbers[word] for word in words if word in self._numbers)

    def scan(self, text: bytes) -> tuple[int, list, list, list]:
        """Return the word count, phrase occurrences, matched name labels and tokenized blocks."""
        words, blocks, seen_words = [], [], set()
        for block in map(ascii_folded_words, _BLOCK_END.split(text)):
            seen_words |= (known_words := self._vocabulary.intersection(block))
            if tokens := self._tokens(known_words):
                blocks.append((len(words), tokens))
            words += block

        def find_occurrences(
            patterns: list[tuple[str, list[bytes]]],
        ) -> list[tuple[int, str]]:
            candidates = (
                pattern for pattern in patterns if seen_words.issuperset(pattern[1])
            )
            return [
                (start, label)
                for label, pattern in sorted(
                    candidates, key=lambda candidate: len(candidate[1])
                )
                for start, word in enumerate(words)
                if word == pattern[0] and words[start : start + len(pattern)] == pattern
            ]

        longest_names = dict(find_occurrences(self._names))
        return (
            len(words),
            sorted(find_occurrences(self._phrases)),
            [*longest_names.values()],
            blocks,
        )


def _keep_most_specific(matches: Column) -> Column:
    """Drop matches whose shared words are covered by one with greater overlap or containment."""

    def is_superseded(match: Column, other: Column) -> Column:
        is_subset = F.size(F.array_except(match["shared"], other["shared"])) == 0
        other_is_larger = F.size(other["shared"]) > F.size(match["shared"])
        return is_subset & (
            other_is_larger | (other["containment"] > match["containment"])
        )

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: is_superseded(match, other)),
    )


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, list[int]]], threshold: Fraction
) -> DataFrame:
    """Join each block to the ``label`` and ``containment`` of every template that it matches."""
    # Safe to collect: at most one row per distinct template word.
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    tokens = sorted({token for _, template in templates for token in template})
    rarest_first = sorted(tokens, key=lambda token: token_counts.get(token, 0))
    rank_by_token = {token: rank for rank, token in enumerate(rarest_first)}

    prefixes = []
    for label, template in templates:
        ranks, required_overlap = sorted(map(rank_by_token.get, template)), ceil(
            threshold * len(template)
        )
        for position, rank in enumerate(ranks[: len(ranks) - required_overlap + 1]):
            prefixes.append((rank, position, label, required_overlap, ranks))
    prefix_index = blocks.sparkSession.createDataFrame(
        prefixes,
        "rank int, template_place int, label string, needed int, template array<int>",
    )

    min_overlap = min(
        (required_overlap for _, _, _, required_overlap, _ in prefixes), default=1
    )
    rank_lookup = F.lit([rank_by_token[token] for token in tokens]).cast("array<int>")
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn(
            "ranks",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select("key", "start", "ranks", F.posexplode(prefix).alias("place", "rank"))
    )
    return (
        probes.join(broadcast_if_small(prefix_index), "rank")
        .filter(_can_reach_threshold(F.col("needed")))
        .withColumn("shared", F.array_intersect("ranks", "template"))
        # The join emits a pair once per shared prefix word; deduplicate by keeping the rarest.
        .filter(
            (F.col("rank") == F.array_min("shared"))
            & (F.size("shared") >= F.col("needed"))
        )
        .withColumn("containment", F.size("shared") / F.size("template"))
    )


def _can_reach_threshold(required_overlap: Column) -> Column:
    """Build the length filter and the positional filter for a pair's rarest shared word."""
    is_long_enough = F.size("ranks") >= required_overlap
    remaining = F.least(
        F.size("ranks") - F.col("place"), F.size("template") - F.col("template_place")
    )
    return is_long_enough & (remaining >= required_overlap)
