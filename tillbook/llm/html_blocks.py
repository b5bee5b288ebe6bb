"""Extract a page's text and its enclosing elements with the standard library HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tillbook.llm.furniture import UNLIKELY, get_content_weight

# HTML tags, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article body center details div fieldset form main section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure header hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS | _PROSE_TAGS
_SKIP_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
_IGNORED_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
# These tags are often misnested, so they are tracked only when their attributes matter.
_FORMATTING_TAGS = frozenset("b big em font i s small strong sub sup tt u".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``unread`` is set if it or an ancestor is hidden, a script or a control.

    ``credit`` is the element's own content weight, which is below 1 if its tag, class, id or role
    suggests boilerplate. Such tags are ``_BOILERPLATE_TAGS``, forms, headers outside an article,
    and nested articles (typically comments).
    """

    tag: str
    label: str
    parent: "Element | None" = field(default=None, repr=False)
    credit: float = 1.0
    unread: bool = False
    in_margin: bool = False
    in_link: bool = False
    in_article: bool = False
    in_code: bool = False


@dataclass(eq=False)
class Leaf:
    """A run of ``text`` within one element. Leaves of the same block share a ``line`` number.

    ``may_be_headline`` is set for an ``h1``, or for a heading whose text appears in the page title.
    """

    element: Element
    line: int
    text: str
    chars: int
    link_chars: int
    may_be_headline: bool


def parse_leaves(html: str) -> tuple[list[Element], list[Leaf]]:
    """Parse a page into its tag-path elements (parents first) and text leaves (in document order).

    Tag paths consist of block elements and any inline elements marked as boilerplate.
    """
    parser = _LeafParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_leaf()
    return parser.elements, parser.leaves


class _LeafParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("html", "html")
        self.elements, self.leaves = [root], []
        # Stack of (open element, element that owns its text, enclosing block).
        self._open = [(root, root, root)]
        self._open_tags = Counter()
        self._title, self._line = "", 0
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_leaf()
        elif tag in _BLOCK_TAGS:
            while (
                block := self._open[-1][2]
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block.tag)
            self._push(tag, dict(attrs))
        elif tag not in _IGNORED_TAGS:
            self._push(tag, dict(attrs))

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent, text_owner, block = self._open[-1]
        suggests_boilerplate = tag in _BOILERPLATE_TAGS or tag in (
            "form",
            "article" if parent.in_article else "header",
        )
        element = Element(
            tag,
            tag,
            text_owner,
            credit=UNLIKELY if suggests_boilerplate else 1.0,
            unread=parent.unread or tag in _SKIP_CONTENT_TAGS,
            in_margin=parent.in_margin or tag in _BOILERPLATE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            in_article=parent.in_article or tag == "article",
            in_code=parent.in_code or tag in ("code", "pre"),
        )
        if attrs and not element.unread:
            _apply_attributes(element, attrs)
        if tag in _BLOCK_TAGS or (element.credit == UNLIKELY and not element.in_code):
            self.end_leaf(ends_line=tag in _BLOCK_TAGS)
            self.elements.append(text_owner := element)
        elif tag in _FORMATTING_TAGS and element.unread == parent.unread:
            return
        self._open.append(
            (element, text_owner, element if tag in _BLOCK_TAGS else block)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element, text_owner, block = self._open[-1]
            if element is text_owner:
                self.end_leaf(ends_line=element is block)
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1][0]
        if element.tag == "title":
            self._title = self._title or " ".join(data.split())
        elif not element.unread:
            self._pieces.append(data)
            if element.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; some versions of the parser raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_leaf(self, ends_line: bool = True) -> None:
        """Flush the buffered text into a new leaf."""
        if self._pieces:
            text = "".join(self._pieces)
            text_owner = self._open[-1][1]
            if clean_text := " ".join(text.split()):
                is_title = text_owner.tag == "h1" or (
                    text_owner.tag in HEADING_TAGS and clean_text in self._title
                )
                leaf = Leaf(
                    text_owner,
                    self._line,
                    text,
                    len(clean_text),
                    self._link_chars,
                    is_title,
                )
                self.leaves.append(leaf)
            elif self.leaves and not self.leaves[-1].text.endswith(" "):
                self.leaves[-1].text += " "
            self._pieces, self._link_chars = [], 0
        self._line += ends_line


def _apply_attributes(element: Element, attrs: dict[str, str | None]) -> None:
    classes, ids, roles = (
        (attrs.get(key) or "").split() for key in ("class", "id", "role")
    )
    element.unread = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    # The id of a heading or section is usually a slug of its title.
    title_slugs = ids if element.tag == "section" else []
    names = (
        classes + ([] if title_slugs or element.tag in HEADING_TAGS else ids) + roles
    )
    element.label = ".".join([element.tag, *names[:1]])
    for name in names + title_slugs:
        require_full_match = name in title_slugs or element.tag not in _BLOCK_TAGS
        element.credit = min(
            element.credit,
            get_content_weight(name, element.in_article, require_full_match),
        )
