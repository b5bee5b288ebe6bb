"""Extracts the main article from a web page using tag-path ratios.

An article's paragraphs share a tag path from the root. That path contains a lot of text and
punctuation, while the paths of menus and notices contain little (Wu et al., "Web news extraction
via path ratios", 2013). For each page:

1. Sum text and punctuation per path, and also divide each total by the path's container count.
   A comment thread has a lot of text overall but little per container.
2. Smooth the four features over the path tree. Headings and lists inherit the full value of their
   sibling paragraphs, while values are damped when crossing a container boundary.
3. Combine the features by geometric mean and select the paths that score close to the maximum.

Text is down-weighted by tags and names that indicate boilerplate and by distance from the headline
(see ``outline``), but selection depends only on the scores. No shuffle is required.
"""

from collections import Counter, defaultdict
from itertools import groupby
from math import prod
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_text_column
from tillbook.llm.html_blocks import CONTAINER_TAGS, Element, Leaf, parse_leaves
from tillbook.llm.outline import Outline, find_headline

THRESHOLD = 0.5
PUNCTUATION = ".,;:!?。、，"
# Damping factors at the boundary of a standalone container and of a container within an article.
_APART, _WITHIN_ARTICLE = 0.2, 0.9
# Prose between selected leaves only has to reach this fraction of the threshold.
_INTERIOR_THRESHOLD_FACTOR = 0.05
# Just below the score of one full-weight letter. If no path reaches it, the page has no article.
_MIN_SCORE = 0.5
# Maximum number of leaves, such as a date or byline, between a headline and its article.
_MAX_HEADLINE_GAP = 2


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract article ``text`` and its ``n_chars`` from each page (``page_id``, ``url``, ``html``).

    A path is selected if it scores at least ``threshold`` times the maximum, so tied paths are
    selected together. Character references are decoded, whitespace within a block is collapsed to
    one space, and blocks are joined with a newline in document order. A ``<br>`` also ends a block.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or depth. Each input row produces
    one output row with ``page_id`` and ``url`` unchanged, including duplicates and nulls. Empty
    input returns no rows, and extra columns are ignored.
    """

    def extract(html: bytes) -> tuple[str]:
        return (extract_page_text(html.decode("utf-8-sig", "replace"), threshold),)

    extracted = pages.select(
        "page_id", "url", map_text_column(extract, "html", "text string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    elements, leaves = parse_leaves(html)
    outline = Outline(elements, leaves)
    tree = PathTree(outline)
    candidates = tree.without_link_lists(leaves)
    article = set(
        _prepend_headline(
            _select_leaves(candidates, tree.scores(candidates), threshold),
            candidates,
            outline,
        )
    )

    def render_leaf(leaf: Leaf) -> str:
        return leaf.text if leaf in article else " " * leaf.text.endswith(" ")

    lines = (
        "".join(map(render_leaf, line)).split()
        for _, line in groupby(leaves, attrgetter("line"))
    )
    return "\n".join(" ".join(words) for words in lines if words)


class Path(NamedTuple):
    """The last edge of a tag path, with damping factors for propagating ``up`` and ``down``."""

    parent: int
    label: str
    up: float
    down: float


class PathTree:
    """A page's distinct tag ``paths``, parents first. ``path_of`` maps elements to path indices."""

    def __init__(self, outline: Outline) -> None:
        self._outline, self.path_of = outline, {}
        path_ids = {Path(0, "", 0, 0): 0}
        parent_path_ids = {None: 0}
        for element in outline.elements:
            up, down = self._couplings(element)
            # Label the main article separately so it shares no paths with other articles' teasers.
            label = (
                "own"
                if element is outline.scope and element.in_article
                else element.label
            )
            path = Path(
                parent_path_ids[element.parent],
                label,
                up,
                down * outline.credits[element],
            )
            self.path_of[element] = parent_path_ids[element] = path_ids.setdefault(
                path, len(path_ids)
            )
            if element.tag == "div" and element.in_article:
                direct_text_path = Path(parent_path_ids[element], "", 1.0, _APART)
                self.path_of[element] = path_ids.setdefault(
                    direct_text_path, len(path_ids)
                )
        self.paths = list(path_ids)

    def _couplings(self, element: Element) -> tuple[float, float]:
        outline, parent = self._outline, element.parent
        if element.tag not in CONTAINER_TAGS:
            return 1.0, 1.0
        if (
            parent.tag in CONTAINER_TAGS
            and outline.leaf_counts[element] == outline.leaf_counts[parent]
        ):
            return 1.0, 1.0
        if parent.in_article or (
            element.tag == "section" and parent in outline.in_scope
        ):
            return _WITHIN_ARTICLE, (
                _APART if outline.is_repeated(element) else _WITHIN_ARTICLE
            )
        return _APART, _APART

    def without_link_lists(self, leaves: list[Leaf]) -> list[Leaf]:
        """Drop leaves with high link density, except headlines and prose on low-density paths."""
        excess_link_chars = Counter()
        for leaf in leaves:
            excess_link_chars[self.path_of[leaf.element]] += (
                2 * leaf.link_chars - leaf.chars
            )
        return [
            leaf
            for leaf in leaves
            if 2 * leaf.link_chars <= leaf.chars
            or leaf.may_be_headline
            or (
                leaf.element.tag not in CONTAINER_TAGS
                and excess_link_chars[self.path_of[leaf.element]] <= 0
            )
        ]

    def scores(self, leaves: list[Leaf]) -> list[float]:
        """Return the combined score of each leaf's path."""
        text_totals = [0.0] * len(self.paths)
        punct_totals = [0.0] * len(self.paths)
        containers = defaultdict(set)
        for leaf in leaves:
            element = leaf.element
            path_id, weight = self.path_of[element], self._outline.weights[element]
            text_totals[path_id] += weight * max(leaf.chars - leaf.link_chars, 1)
            punct_totals[path_id] += weight * (
                sum(map(leaf.text.count, PUNCTUATION)) or 0.5
            )
            containers[path_id].add(
                element if element.tag in CONTAINER_TAGS else element.parent
            )
        ratios = [
            [
                total and total / len(containers[path_id])
                for path_id, total in enumerate(totals)
            ]
            for totals in (text_totals, punct_totals)
        ]
        smoothed = [
            self._smoothed(feature) for feature in (text_totals, punct_totals, *ratios)
        ]
        path_scores = [
            round(prod(features) ** (1 / len(features)), 6)
            for features in zip(*smoothed)
        ]
        return [path_scores[self.path_of[leaf.element]] for leaf in leaves]

    def _smoothed(self, feature: list[float]) -> list[float]:
        """For each path, sum the feature over all paths, damped by the edges between them."""
        sums = list(feature)
        edges = list(enumerate(self.paths))[1:]
        for path_id, (parent, _, up, _) in reversed(edges):
            sums[parent] += up * sums[path_id]
        for path_id, (parent, _, up, down) in edges:
            sums[path_id] = down * sums[parent] + (1 - up * down) * sums[path_id]
        return sums


def _select_leaves(
    leaves: list[Leaf], scores: list[float], threshold: float
) -> list[Leaf]:
    if max(scores, default=0) < _MIN_SCORE:
        return []
    cutoff = min(threshold, 1) * max(scores)
    selected_idx = [i for i, score in enumerate(scores) if score >= cutoff]
    span = slice(selected_idx[0], selected_idx[-1] + 1)
    non_prose_tags = CONTAINER_TAGS - {"td"}
    return [
        leaf
        for leaf, score in zip(leaves[span], scores[span])
        if score
        >= cutoff
        * (1 if leaf.element.tag in non_prose_tags else _INTERIOR_THRESHOLD_FACTOR)
    ]


def _prepend_headline(
    article: list[Leaf], leaves: list[Leaf], outline: Outline
) -> list[Leaf]:
    """If the article has no headline, prepend the nearest candidate just above it."""
    if not article or find_headline(article):
        return article
    trusted = set(outline.trusted)
    preceding = [leaf for leaf in leaves[: leaves.index(article[0])] if leaf in trusted]
    return [
        leaf for leaf in preceding[-_MAX_HEADLINE_GAP - 1 :] if leaf.may_be_headline
    ][-1:] + article
