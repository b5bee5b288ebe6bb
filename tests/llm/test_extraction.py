import html
import re
from math import prod

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, generate_text, table
from tillbook.llm.extraction import (
    PUNCTUATION,
    PathTree,
    extract_main_text,
    extract_page_text,
)
from tillbook.llm.html_blocks import CONTAINER_TAGS, parse_leaves
from tillbook.llm.outline import Outline
from tillbook.llm.queries import page_texts

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Uppercase layout placeholders are article content; lowercase ones are boilerplate.
PAGE_PARTS = {
    "TITLE": "A headline of some length",
    "FIRST": generate_text(1, 80),
    "SECOND": generate_text(2, 60),
    "THIRD": generate_text(3, 40),
    "SHORT": "Yes.",
    "HEADING": "Second part",
    "ITEM": "an item",
    "menu": "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)),
    "blurb": generate_text(4, 30),
    "essay": generate_text(5, 300),
    "thread": "".join(
        f"<div><b>Reader</b><p>{generate_text(n, 50)}</p></div>" for n in range(10, 22)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{blurb}</p></header><nav><ul>{menu}</ul></nav><main>
        <article><header><h1>{TITLE}</h1><p class="byline">By someone</p></header><p>{FIRST}
        <aside>{blurb}</aside><section class="a"><h2 id="comments">{HEADING}</h2><p>{SECOND}
        </section><section class="b"><ul><li>{ITEM}<li>{ITEM}</ul></section><footer>{blurb}</footer>
        </article><section>{thread}</section></main><footer><p>{essay}</p></footer>""",
    "named": """<body class="has-sidebar"><div id="header"><h1>Site</h1></div>
        <div class="cookieBanner"><p>{blurb}</p></div><div class="wrap with-sidebar">
        <div class="post"><h1>{TITLE}</h1><div>1 May</div><div class="text"><p>{FIRST}</p>
        <div class="ad-slot"><p>{blurb}</p></div><div class="code"><pre>{ITEM}</pre></div>
        <p>{SECOND}</p><p>{SHORT}</p></div></div><div id="sidebar"><p>{essay}</p></div></div>""",
    "unnamed": """<div class="a"><ul>{menu}</ul></div><div class="b">{blurb}</div><div class="c">
        <h1>{TITLE}</h1><p>{FIRST}</p><div class="g">{blurb}</div><h2>{HEADING}</h2>
        <blockquote><p>{SHORT}</p></blockquote><p>{SECOND}</p><ul>{menu}</ul></div>
        <div class="d">{thread}</div><div class="e"><p>{blurb}</p></div>""",
    "no headline": """<div class="a"><ul>{menu}</ul></div><div class="c"><p>{FIRST}<p>{SECOND}
        <p>{THIRD}</div><div class="e"><p>{blurb}</p></div>""",
    "table": """<table><tr><td><a href="/">Home</a><br><a href="/b">Blog</a><td class="main">
        {FIRST}<br><br>{SECOND}<tr><td class="last">{blurb}</table>""",
    "all in a form": """<form><div><ul>{menu}</ul></div><div class="c"><h1>{TITLE}</h1><p>{FIRST}
        </p><p hidden>{blurb}</p><p style="display: none">{blurb}</p><button>Send</button></div>
        </form><form><p>{blurb}</p></form>""",
    "tiny article": "<div><p>{essay}</p></div><article><h1>{TITLE}</h1><p>{SHORT}</p></article>",
    "table in the article": """<div class="c"><p>{FIRST}</p><table><tr><td>{ITEM}<td>{SHORT}</table>
        <p>{SECOND}</p></div>""",
    "headline in the title": """<title>A headline of some length - Site</title><div class="a">
        <h1>Site</h1><p>{blurb}</p></div><div class="c"><header><h2>{TITLE}</h2></header>
        <p>{THIRD}</div><div class="d"><h3>Your views</h3>{thread}</div>""",
    "comments as articles": """<article><div class="post-header"><h1>{TITLE}</h1></div><p>{THIRD}
        <section><article><p>{essay}</article><article><p>{blurb}</article></section></article>""",
    "sections named after titles": """<article><h1>{TITLE}</h1><p>{FIRST}
        <section id="side-effects"><h2>{HEADING}</h2><p>{THIRD}</section>
        <section id="related-work"><p>{SHORT}</section><section id="informed-consent">{SHORT}
        </section><div class="cookie-recipe"><p>{ITEM}</div></article>""",
    "beside a sidebar": """<div class="content has-sidebar"><p>{FIRST}<p>{SECOND}<p>{THIRD}
        <p>{SHORT}<p>{SHORT}</div><div class="sidebar"><p>{blurb}</div>""",
    "in a form, without a headline": """<form><p>{FIRST}<p>{SECOND}<p>{THIRD}<p>{SHORT}<p>{SHORT}
        </form><footer>{essay}</footer>""",
    "misnamed": """<header><h1>Site</h1></header><div class="page-sidebar"><p>{FIRST}<p>{SECOND}
        <p>{THIRD}</div><div><p>{blurb}</div>""",
    "below its headline": """<h1>{TITLE}</h1><article class="post category-social-media">
        <p>{FIRST}<p>{SECOND}</article>""",
    "named comments in the article": """<article><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}
        <section id="discussion"><h2>Discussion</h2><p>{blurb}<p>{blurb}</section>
        <div class="kommentare"><p>{essay}</div></article>""",
    "unnamed comments in the article": """<article><h1>{TITLE}</h1><div class="a"><p>{SHORT}</div>
        <div class="b"><p>{FIRST}<p>{SECOND}</div><div class="c">{thread}</div></article>""",
    "a container for each paragraph": """<article><h1>{TITLE}</h1><p>{SHORT}</p><div><p>{FIRST}
        </div><div><p>{SECOND}</div><div><h2>{HEADING}</h2></div></article>""",
    "teasers": """<article><h1>{TITLE}</h1><p>{THIRD}</article><article><h2>More</h2><p>{essay}""",
    "no article": """<nav><ul>{menu}</ul></nav><div class="notice">{blurb}</div>""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    expected = [PAGE_PARTS[part] for part in re.findall(r"\{([A-Z]+)\}", LAYOUTS[name])]
    assert extract_page_text(LAYOUTS[name].format(**PAGE_PARTS)) == "\n".join(expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;amp; b\n\t&lt;p&gt;&nbsp;&#233;&#x1F600; </p>",
            "a &amp; b <p> é\U0001f600",
        ),
        (
            "<p>un<b>bro</b>ken <a href='/x>y'>link</a> in a line.",
            "unbroken link in a line.",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        ("<p><b>open<br><p>next</p></div></span>", "open\nnext"),
        ("<![if x]><p>a &#" + "9" * 5000 + ";<![what]>", "a \ufffd"),
        ("plain text", "plain text"),
        (
            "<p>a <span class=hljs-comment>b</span> <a class=cookie-recipe>c</a>.",
            "a b c.",
        ),
        (
            "<p>a<small class=advert>b</small> <b hidden>c</b><i class=ad>d</i>e.",
            "a e.",
        ),
        ("<pre>a <span class='token comment'># b</span></pre>", "a # b"),
    ],
    ids=[
        "references",
        "inline",
        "unread",
        "unclosed",
        "hostile",
        "plain",
        "names",
        "ads",
        "code",
    ],
)
def test_converts_markup_to_text(markup, text):
    assert extract_page_text(markup) == text


def naive_scores(tree, outline, leaves):
    """Compute reference leaf scores by traversing the path tree between every pair of leaves."""

    def get_ancestors(leaf):
        path_ids = [tree.path_of[leaf.element]]
        while path_ids[-1]:
            path_ids.append(tree.paths[path_ids[-1]].parent)
        return set(path_ids)

    def compute_features(leaf):
        same_path_elements = (
            other.element
            for other in leaves
            if get_ancestors(other) == get_ancestors(leaf)
        )
        containers = {
            el if el.tag in CONTAINER_TAGS else el.parent for el in same_path_elements
        }
        non_link_chars = max(len(" ".join(leaf.text.split())) - leaf.link_chars, 1)
        punctuation_count = (
            sum(character in PUNCTUATION for character in leaf.text) or 0.5
        )
        sums = outline.weights[leaf.element] * np.array(
            [non_link_chars, punctuation_count]
        )
        return np.append(sums, sums / len(containers))

    def propagation_weight(source, target):
        up = prod(
            tree.paths[path_id].up
            for path_id in get_ancestors(source) - get_ancestors(target)
        )
        return up * prod(
            tree.paths[path_id].down
            for path_id in get_ancestors(target) - get_ancestors(source)
        )

    features = {leaf: compute_features(leaf) for leaf in leaves}
    smoothed = (
        sum(propagation_weight(other, leaf) * features[other] for other in leaves)
        for leaf in leaves
    )
    return [sums.prod() ** 0.25 for sums in smoothed]


@pytest.mark.parametrize("name", LAYOUTS)
def test_scores_match_naive_pairwise_traversal(name):
    elements, leaves = parse_leaves(LAYOUTS[name].format(**PAGE_PARTS))
    tree = PathTree(outline := Outline(elements, leaves))
    assert tree.scores(leaves) == pytest.approx(
        naive_scores(tree, outline, leaves), abs=1e-6
    )


TAGS = "p div article h1 li td tr a nav form span main header svg".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<a href=x>",
    *"x.<&",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_trimmed_blocks(markup):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(markup).splitlines()
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 30) for n in range(3000)]
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "u", "<p>é\U0001f600", "é\U0001f600"),
        (2, "u", "<p>é\U0001f600", "é\U0001f600"),
        (3, "long", "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        (4, "deep", "<div>" * 20_000 + "Bottom.", "Bottom."),
    ]
    extracted_df = extract_main_text(
        table(spark, cases, f"{PAGES_SCHEMA}, text string")
    )
    assert to_multiset(extracted_df) == to_multiset(
        (n, url, text, len(text)) for n, url, _, text in cases
    )
    assert not extract_main_text(table(spark, [], PAGES_SCHEMA)).collect()


@pytest.fixture(scope="module")
def sample_pages(corpus):
    """Load the sample pages, adding the expected ``text`` from each ``<article>`` element."""
    pages = pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        page["text"] = "\n".join(filter(None, blocks))
    return pages


def test_query_extracts_article_from_each_sample_page(spark, corpus, sample_pages):
    expected = (
        (page["page_id"], page["url"], page["text"], len(page["text"]))
        for page in sample_pages
    )
    assert to_multiset(page_texts(spark, corpus)) == to_multiset(expected)


def test_no_sample_page_is_extracted_correctly_without_ratio_scores(
    sample_pages, monkeypatch
):
    monkeypatch.setattr(PathTree, "scores", lambda _, leaves: [1.0] * len(leaves))
    assert not any(
        extract_page_text(page["html"]) == page["text"] for page in sample_pages
    )


def test_ratio_scores_alone_extract_most_sample_pages_correctly(sample_pages):
    def strip_semantic_hints(markup):
        for index, tag in enumerate(["nav", "article", "footer"]):
            markup = markup.replace(f"<{tag}>", f"<div id={index}>").replace(
                f"</{tag}>", "</div>"
            )
        return markup.replace('<div class="ad">', "<div>").replace("h1>", "p>")

    n_correct = sum(
        extract_page_text(strip_semantic_hints(page["html"])) == page["text"]
        for page in sample_pages
    )
    assert n_correct > 0.9 * len(sample_pages)
