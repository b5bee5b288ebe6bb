"""Structural priors for locating the main article in an HTML page."""

from collections import Counter
from collections.abc import Iterable

from tillbook.llm.furniture import UNLIKELY
from tillbook.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, Element, Leaf

# Weight multipliers for text outside the headline's container and outside its ``<article>``.
_AWAY_FROM_HEADLINE = 0.1
_AWAY_FROM_ARTICLE = 0.001
# Credit for similar sibling containers that each start with a byline, such as a commenter's name.
_SIGNED, _SIGNATURE_CHARS = 0.3, 40
_STORY_LEAVES = 3


class Outline:
    """Computes a page's per-element ``credits`` and ``weights``, and its headline's ``scope``.

    An element's text weight is the product of the credits on its path from the root, with a
    penalty if it is out of scope. Article wrappers get full credit regardless of tag or names.
    """

    def __init__(self, elements: list[Element], leaves: list[Leaf]) -> None:
        self.elements = elements
        self.leaf_counts = self._summed((leaf, 1) for leaf in leaves)
        self._peers = Counter(
            (el.parent, el.label) for el in elements if self.leaf_counts[el]
        )
        self.credits = {
            el: 1.0 if el.tag in ("body", "main") else el.credit for el in elements
        }
        for element in self._signed(leaves):
            self.credits[element] = min(element.credit, _SIGNED)

        content_leaves = [leaf for leaf in leaves if not leaf.element.in_margin]
        prose_chars = self._prose(content_leaves)
        wrappers = {
            element
            for element in elements
            if 2 * prose_chars[element] > prose_chars[None]
        }
        self.credits |= dict.fromkeys(
            _get_headline_containers(content_leaves, wrappers), 1.0
        )
        self.trusted = self._trusted(content_leaves)
        if not (find_headline(self.trusted) and self._prose(self.trusted)[None]):
            self.credits |= {
                el: 1.0 for el in wrappers if self.leaf_counts[el] >= _STORY_LEAVES
            }
            self.trusted = self._trusted(content_leaves)

        self.scope, out_of_scope_weight = self._scope()
        self.in_scope, self.weights = {self.scope}, self._products()
        for element in elements:
            if element is self.scope or element.parent in self.in_scope:
                self.in_scope.add(element)
            else:
                self.weights[element] *= out_of_scope_weight

    def is_repeated(self, element: Element) -> bool:
        """Return whether an element is a ``<div>`` with similar siblings, as in a comment thread."""
        return element.tag == "div" and self._peers[element.parent, element.label] > 1

    def _summed(self, leaf_values: Iterable[tuple[Leaf, int]]) -> Counter:
        """Sum the values in each element's subtree, storing the page total under ``None``."""
        totals = Counter()
        for leaf, value in leaf_values:
            totals[leaf.element] += value
        for element in reversed(self.elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _prose(self, leaves: list[Leaf]) -> Counter:
        body_leaves = (leaf for leaf in leaves if leaf.element.tag not in HEADING_TAGS)
        return self._summed(
            (leaf, leaf.chars - leaf.link_chars) for leaf in body_leaves
        )

    def _products(self) -> dict[Element | None, float]:
        products = {None: 1.0}
        for element in self.elements:
            products[element] = products[element.parent] * self.credits[element]
        return products

    def _trusted(self, leaves: list[Leaf]) -> list[Leaf]:
        products = self._products()
        return [leaf for leaf in leaves if products[leaf.element] > UNLIKELY]

    def _signed(self, leaves: list[Leaf]) -> list[Element]:
        visited, candidates = {None}, []
        for leaf in leaves:
            element, is_short = leaf.element, leaf.chars <= _SIGNATURE_CHARS
            is_byline = (
                is_short
                and element.tag not in HEADING_TAGS
                and leaf.text.rstrip()[-1] not in ".!?"
            )
            while element not in visited:
                visited.add(element)
                if is_byline and self.leaf_counts[element] > 1 and element.tag == "div":
                    candidates.append(element)
                element = element.parent
        sibling_counts = Counter(
            (element.parent, element.label) for element in candidates
        )
        return [
            element
            for element in candidates
            if sibling_counts[element.parent, element.label] > 1
        ]

    def _scope(self) -> tuple[Element, float]:
        """Return the likely article container and the weight multiplier for text outside it."""
        prose_chars = self._prose(self.trusted)
        headline = find_headline(self.trusted)
        semantic_elements = (
            el
            for el in self.elements
            if el.tag in ("article", "main") and prose_chars[el]
        )
        anchor = headline or max(semantic_elements, key=prose_chars.get, default=None)
        containers = [
            el
            for el in _get_self_and_ancestors(anchor)
            if el.tag in CONTAINER_TAGS and prose_chars[el]
        ]
        articles = [element for element in containers if element.tag == "article"]
        out_of_scope_weight = (
            _AWAY_FROM_ARTICLE if articles and headline else _AWAY_FROM_HEADLINE
        )
        return (articles or containers or self.elements)[0], out_of_scope_weight


def find_headline(leaves: list[Leaf]) -> Element | None:
    """Return the longest candidate, preferring those in an article; short ones may be site names."""
    headings = [leaf for leaf in leaves if leaf.may_be_headline]
    best = max(
        headings, key=lambda leaf: (leaf.element.in_article, leaf.chars), default=None
    )
    return best and best.element


def _get_self_and_ancestors(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _get_headline_containers(
    leaves: list[Leaf], wrappers: set[Element]
) -> list[Element]:
    """Return the wrappers, articles and content headers among the headline and its ancestors."""
    paragraph_parents = {
        leaf.element.parent for leaf in leaves if leaf.element.tag == "p"
    }

    def is_content_container(parent: Element) -> bool:
        return parent.tag == "main" or (
            parent in paragraph_parents and parent.tag not in ("body", "html")
        )

    return [
        element
        for element in _get_self_and_ancestors(find_headline(leaves))
        if element in wrappers
        or element.tag == "article"
        or ("head" in element.label and is_content_container(element.parent))
    ]
