"""Down-weight text whose element's class, id or role suggests boilerplate. No text is removed."""

import re

# Weights for names that indicate boilerplate, often indicate it, or only contain a keyword.
UNLIKELY, DOUBTFUL, MENTIONED = 1e-4, 0.2, 0.8

# Keywords that almost always indicate boilerplate in a class name.
_BOILERPLATE_JARGON = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs byline comentario "
    "comentarios comment commentaire commentaires commentlist comments contentinfo disqus footer "
    "kommentar kommentare masthead menubar nav navbar newsletter pagination popup promo publicidad "
    "sidebar signup sponsored subscribe toolbar topbar werbung".split()
)
# All boilerplate keywords, including those that could also be the topic of an article.
_BOILERPLATE_WORDS = _BOILERPLATE_JARGON | frozenset(
    "alert banner complementary consent cookie cookies copyright dialog foot gdpr menu modal "
    "navigation notice related replies reply share sharing side social sponsor sponsors "
    "widget".split()
)
# Keywords used for both comment sections and article sections.
_AMBIGUOUS_WORDS = frozenset("discussion feedback reactions responses reviews".split())
# Stop words that describe an element's position or owner rather than its purpose.
_FILLER_WORDS = frozenset(
    "area articles bar block body bottom box button buttons card col column container content form "
    "global inner item items left link links list main media outer page panel post posts reader "
    "right section site slot stories text thread tools top unit user wrap wrapper".split()
)
# Prefixes of modifier classes that describe a page or post, e.g. "has-sidebar" or "tag-comments".
_MODIFIER_WORDS = frozenset("category has is layout no tag with without".split())

_PAGE_HEADER = re.compile(r"(?i:((global|main|page|site|top)[-_]?)?head(er)?)(?![a-z])")
_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z][a-z]|[A-Z]{2,}(?![a-z])")


def get_content_weight(name: str, in_article: bool, require_full_match: bool) -> float:
    """Return the content weight implied by an element's class, id or role.

    With ``require_full_match``, a keyword match marks the name as boilerplate only if all of its
    non-filler words are keywords. Use this for names that may be generated from a title.
    """
    words = [
        word
        for word in map(str.lower, _WORD.findall(name))
        if word not in _FILLER_WORDS
    ]
    if not words:
        return 1.0
    if _BOILERPLATE_WORDS.issuperset(words) or (
        _PAGE_HEADER.match(name) and not in_article
    ):
        return UNLIKELY
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return DOUBTFUL if words[-1] in _AMBIGUOUS_WORDS else 1.0
    suggests_boilerplate = words[
        -1
    ] in _BOILERPLATE_WORDS or not _BOILERPLATE_JARGON.isdisjoint(words)
    is_exempt = require_full_match or words[0] in _MODIFIER_WORDS
    return UNLIKELY if suggests_boilerplate and not is_exempt else MENTIONED
