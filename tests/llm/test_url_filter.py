import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import to_multiset, table
from tillbook.llm.queries import URL_RULES, url_verdicts
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    classify_urls,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL_RULE_CASES = [
    ("https://A.Example.ORG/en/2?x=/es/", "a.example.org", "/en/2", "org/", ALLOW),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://a.b.example.org/es/", "a.b.example.org", "/es/", "example.org/es/", BLOCK),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://c.example.org/ES/", "c.example.org", "/ES/", "org/", ALLOW),
    ("x://com/de/a://b", "com", "/de/a://b", "com/de/", BLOCK),
    ("http://bare.org", "bare.org", "", None, ALLOW),
    ("http://query.com?/de/", "query.com", "", None, ALLOW),
    ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_links_html(*hosts):
    return "".join(
        f'<p><A class="x" HREF="https://{host}/page">link</A></p>' for host in hosts
    )


def test_parses_urls_and_matches_rules(spark):
    pages = [(None, url, None) for url, *_ in URL_RULE_CASES] * 2
    classified_df = classify_urls(table(spark, pages, PAGES_SCHEMA), URL_RULES)
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == to_multiset(r[1:] for r in URL_RULE_CASES * 2)


def test_scores_and_verdicts_match_dense_solution(spark):
    rng, num_hosts = random.Random(4), 30
    edges = [
        (rng.randrange(num_hosts), rng.randrange(num_hosts) * (n % 3 > 0))
        for n in range(70)
    ]
    pages = [
        (
            n,
            f"http://h{n}/a",
            make_links_html(*(f"h{target}" for source, target in edges if source == n)),
        )
        for n in range(num_hosts)
    ]
    rules = [UrlRule(BLOCK, "h0"), UrlRule(ALLOW, "h1"), UrlRule(ALLOW, "h2", "/b")]
    pages_df = table(spark, [*pages, (num_hosts, "http://h2/b", None)], PAGES_SCHEMA)
    rows = sorted(
        classify_urls(
            pages_df, rules, propagation=PropagationConfig(damping=0.5)
        ).collect()
    )[:num_hosts]

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(link_matrix, seeds):
        transition = (
            0.5 * link_matrix / np.maximum(link_matrix.sum(axis=1, keepdims=True), 1)
        )
        return 0.5 * np.linalg.solve(
            np.eye(num_hosts) - transition.T, np.pad(seeds, (0, num_hosts - len(seeds)))
        )

    trust = solve_pagerank(adjacency, [0, 1, 0.5])
    distrust = solve_pagerank(adjacency.T, [1])
    assert np.abs(trust - [row.trust for row in rows]).sum() <= 1.5e-4
    assert np.abs(distrust - [row.distrust for row in rows]).sum() <= 1e-4
    blocked = (distrust >= 0.02) & (distrust > 2 * trust)
    assert [row.verdict == BLOCK for row in rows[2:]] == blocked[2:].tolist()
    assert 3 < blocked.sum() < num_hosts - 3


def test_distrust_blocks_linking_hosts_unless_trusted(spark):
    html_by_host = {
        "bad.test": make_links_html("victim.test"),
        "farm.test": "x" * 500_000 + make_links_html("BAD.test", "bad.test"),
        "feeder.test": "<a href=//farm.test>link</a>",
        "good.test": make_links_html("news.test"),
        "news.test": make_links_html("bad.test"),
        "victim.test": "",
        "quoting.test": "https://bad.test/ <img src='https://bad.test/'> <a href='/bad.test'>",
        "tied.test": None,
    }
    pages_df = table(
        spark,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGES_SCHEMA,
    )
    rules = [
        UrlRule(ALLOW, "good.test"),
        UrlRule(ALLOW, "tied.test"),
        UrlRule(BLOCK, "tied.test"),
    ]
    host_list_df = table(
        spark, [("Bad.test", BLOCK), (None, None)], "host string, verdict string"
    )
    blocked = (
        classify_urls(pages_df, rules, host_list_df)
        .filter("verdict = 'block'")
        .collect()
    )
    assert {row.host for row in blocked} == {
        "bad.test",
        "farm.test",
        "feeder.test",
        "tied.test",
    }


def test_empty_pages_and_rules_return_no_rows(spark):
    assert not classify_urls(table(spark, [], PAGES_SCHEMA), []).collect()


def test_url_verdicts_match_reference_on_sample_corpus(spark, corpus):
    actual = {row.page_id: row for row in url_verdicts(spark, corpus).collect()}
    pages = pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    assert len(actual) == len(pages)
    matches_by_page = {}
    verdicts_by_host = defaultdict(list)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, None)
        )
        matches_by_page[page["page_id"]] = host, path, rule, verdict
        verdicts_by_host[host].append(verdict)
    for page_id, (host, path, rule, verdict) in matches_by_page.items():
        # The sample has no cross-host links, so each score is just (1 - damping) * seed weight.
        trust, distrust = (
            0.15 * verdicts_by_host[host].count(label) for label in (ALLOW, BLOCK)
        )
        is_blocked = (
            distrust >= 0.02 * len(verdicts_by_host[host]) and distrust > 2 * trust
        )
        assert actual[page_id][1:5] == (
            host,
            path,
            rule,
            verdict or (ALLOW, BLOCK)[is_blocked],
        )
