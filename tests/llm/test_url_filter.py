"""Test URL filtering. All hosts and links here are synthetic."""

from __future__ import annotations

import numpy as np

from firmscore.llm import queries
from firmscore.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    extract_host_links,
)
from firmscore.operators.frames import create_literal_df
from tests.llm.support import run_reference_sql, with_duplicate_and_null_ids
from tests.support import assert_same_rows, get_final_plan


def make_pages_df(spark, html_by_url: dict[str | None, str | None]):
    rows = [(n, url, html) for n, (url, html) in enumerate(html_by_url.items())]
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.ORG/en/15?x=/es/": (
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/es/#top": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://b.example.org/ES/": ("b.example.org", "/ES/", "org/", ALLOW),
        "http://c.org?to=http://d.com/de/": ("c.org", "", None, ALLOW),
        "x://com/de/\nÉ": ("com", "/de/\nÉ", "com/de/", BLOCK),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_duplicate_and_null_ids(
        make_pages_df(spark, dict.fromkeys(cases)), "page_id"
    )
    verdicts = UrlFilter(queries.URL_RULES).judge(pages)
    assert_same_rows(
        verdicts.select("host", "path", "rule", "verdict"), list(cases.values()) * 3
    )


def test_distrust_propagates_to_linking_hosts_and_is_outweighed_by_trust(spark):
    pages = {
        "http://library.test/": make_links_html("news.test"),
        "http://news.test/": make_links_html("big-casino.test"),
        "http://big-casino.test/": make_links_html("victim.test"),
        "http://feeder.test/": "x" * 2_000_000 + make_links_html("big-casino.test"),
        "http://doorway.test/": make_links_html("feeder.test"),
        "http://victim.test/": None,
    }
    verdicts = UrlFilter([UrlRule(ALLOW, "library.test")]).judge(
        make_pages_df(spark, pages)
    )
    blocked_hosts = {row.host for row in verdicts.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"big-casino.test", "feeder.test", "doorway.test"}


def test_propagation_solves_pagerank_equations(spark):
    adjacency = np.random.default_rng(1).random((30, 30)) < 0.08
    adjacency[1:, 0] = True
    edges = np.argwhere(adjacency).astype(str).tolist()
    links = create_literal_df(spark, edges, "host string, target string")
    seeds = [("trust", "1"), ("trust", "2"), ("distrust", "0")]
    url_filter = UrlFilter(damping=0.5, tolerance=1e-3)
    host_scores = url_filter.propagate(
        links, create_literal_df(spark, seeds, "flow string, host string")
    )
    rows_by_host = {int(row.host): row for row in host_scores.collect()}
    for score_type, matrix in (("trust", adjacency), ("distrust", adjacency.T)):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed_vector = [(score_type, str(host)) in seeds for host in range(30)]
        expected = np.linalg.solve(np.eye(30) - 0.5 * transition_matrix.T, seed_vector)
        assert (
            sum(
                abs(rows_by_host[host][score_type] - expected[host])
                for host in range(30)
            )
            < 2e-3
        )


def test_extracts_links_across_href_syntax_variants(spark):
    html = (
        "<A class=x HREF = 'HTTP://One.test/a'><a href=//two.test?q><a href=\"/three.test\">"
        '<a data-href="http://four.test"><img src="http://five.test">'
    ) + make_links_html("own.test", "two.test")
    pages = create_literal_df(spark, [("own.test", html)], "host string, html string")
    assert_same_rows(
        extract_host_links(pages), [("own.test", "one.test"), ("own.test", "two.test")]
    )


def test_empty_table(spark):
    assert UrlFilter().judge(make_pages_df(spark, {})).collect() == []


def test_query_applies_rules_without_python_udfs(spark, medium):
    verdicts = queries.url_verdicts(spark, medium)
    rule_verdicts = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_same_rows(rule_verdicts, run_reference_sql(medium, "url_rule_verdicts"))
    assert "Python" not in get_final_plan(verdicts)
