"""URL parts and rules against a plain reading, and propagation against a matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger.llm.url_trust import host_links, host_scores, judge_pages


def link(address):
    return f'<p><A class="x" HREF="{address}">x</a>'


PAGES = [
    (1, "http://A.Example.com/en/x?q", None, "a.example.com", "/en/x", "example.com/en/"),
    (2, "https://m.www.example.com/en/", "", "m.www.example.com", "/en/", "www.example.com/en/"),
    (3, "http://example.com", "", "example.com", "", None),
    (4, "x http://b.net/fr/a#b://c", "", "b.net", "/fr/a", "net/fr/"),
    (5, "http://notexample.com/en/", "", "notexample.com", "/en/", "com/"),
    (6, None, None, "", "", None), (7, "no address", "", "", "", None), (7, "no address", "", "", "", None),
    (8, "http://\nÉ.COM?a/b", "", "\nÉ.com", "", None),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h, *_ in PAGES], "page_id long, url string, html string, host string")
    verdicts = {"com/": "allow", "www.example.com/en/": "allow", None: "allow"}
    got = sorted(((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_pages(pages).collect()), key=str)
    assert got == sorted(((i, h, p, r, verdicts.get(r, "block")) for i, _, _, h, p, r in PAGES), key=str)
    assert judge_pages(pages.limit(0)).count() == 0


def test_distrust_flows_to_those_who_link_to_blocked_pages(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/fr/1", None), (2, "http://bad.net/fr/2", None), (3, "http://good.com/", link("http://friend.org/")),
        (4, "http://friend.org/", link("http://bad.net/fr/1")), (5, "http://farm.org/", link("https://BAD.net/")), (6, "http://alone.org/", "")],
        "page_id long, url string, html string")
    verdicts = {r["host"]: r["verdict"] for r in judge_pages(pages).collect()}
    assert verdicts == {"bad.net": "block", "good.com": "allow", "friend.org": "allow", "farm.org": "block", "alone.org": "allow"}


@pytest.mark.parametrize("seed", range(2))
def test_scores_equal_the_matrix_solution(spark, seed):
    rng = np.random.default_rng(seed)
    n = 12
    weights = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.3)
    np.fill_diagonal(weights, 0)
    trusted, blocked = rng.integers(0, 5, n), rng.integers(0, 5, n)

    def solve(w, start):
        share = w / np.maximum(w.sum(1, keepdims=True), 1)
        return np.linalg.solve(np.eye(n) - 0.6 * share.T, start)

    names = [f"h{i}" for i in range(n)]
    links = spark.createDataFrame([(names[i], names[j], int(weights[i, j])) for i in range(n) for j in range(n) if weights[i, j]],
                                  "source string, target string, links long")
    seeds = spark.createDataFrame([(names[i], int(trusted[i]), int(blocked[i])) for i in range(n)], "host string, allowed long, blocked long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in host_scores(seeds, links, 0.6, 1e-4).collect()}
    expected = np.column_stack([solve(weights, trusted), solve(weights.T, blocked)])
    assert np.allclose([got.get(h, (0, 0)) for h in names], expected, atol=0.05)


def test_unrelated_pages_do_not_shorten_the_reach_of_distrust(spark):
    links = spark.createDataFrame([("near", "bad", 1), ("far", "near", 1), ("farther", "far", 1)], "source string, target string, links long")
    seeds = spark.createDataFrame([("unrelated", 1_000_000, 0), ("bad", 0, 5_000)], "host string, allowed long, blocked long")
    distrust = {r["host"]: r["distrust"] for r in host_scores(seeds, links).collect()}
    assert distrust == pytest.approx({"unrelated": 0, "bad": 5000, "near": 4250, "far": 3612.5, "farther": 3070.625})


def test_links_within_a_host_do_not_count(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", link("/x") + link("http://A.com/y") + link("http://b.com") * 2)],
                                  "page_id long, url string, html string")
    assert [tuple(r) for r in host_links(pages).collect()] == [("a.com", "b.com", 2)]


def test_links_without_a_scheme_count(spark):
    html = link("//Other.org/x?from=http://c.com/") + link("///x") + link("//a.com/y") + link("/x//d.com/")
    pages = spark.createDataFrame([(1, "http://a.com/", html)], "page_id long, url string, html string")
    assert [tuple(r) for r in host_links(pages).collect()] == [("a.com", "other.org", 1)]
