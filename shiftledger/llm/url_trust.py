"""Admission of web pages by URL rules and, beyond them, by the link graph.

Pages that a rule allows or blocks are seeds. Trust flows from hosts with
allowed pages along their links, and distrust flows against the links to those
who point at blocked pages, both as personalised PageRank. A host whose
distrust outweighs its trust by more than a threshold per page is blocked for
pages no rule covers. Everything runs on built-in column functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored

# Host and path prefix with the verdict on them.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
DAMPING = 0.85
TOLERANCE = 0.01
MAX_DISTRUST = 0.5


def url_host(url: Column | str) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null. A rule fits
    its host and all subdomains, where the path starts with the rule's."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: links between different hosts, from addresses in ``html``
    that name a host, with or without a scheme (``//host/path``)."""
    address = F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)""")
    links = pages.select(url_host("url").alias("source"), F.explode(F.regexp_extract_all("html", address, 1)).alias("to"))
    to = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    return links.select("source", url_host(to).alias("target")) \
        .filter("source <> target and source <> '' and target <> ''") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` of all hosts reached from ``seeds`` (``host, allowed, blocked``).

    A unit is one seed page. Each step passes on ``damping`` of what the last
    one brought, in proportion to links, until neither the trust nor the distrust
    still on its way could add ``tolerance`` to any host, even if all of it met there.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "links") \
        .union(links.select(F.lit("distrust"), "target", "source", "links"))
    out = ways.groupBy("kind", "from").agg(F.sum("links").alias("out"))
    ways = stored(ways.join(out, ["kind", "from"]).select("kind", "from", "to", (F.col("links") / F.col("out")).alias("share")), "links")
    step = stored(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("allowed").cast("double"), F.lit("distrust"), F.col("blocked").cast("double")))
        .alias("kind", "mass")).filter("mass > 0"), "seeds")

    def still_to_come(step: DataFrame) -> float:
        """The most that all later steps together can bring, of trust or of distrust."""
        moving = step.groupBy("kind").agg(F.sum("mass").alias("mass")).agg(F.max("mass")).first()[0] or 0.0
        return moving * damping / (1 - damping)

    steps, rest = [step], 0.0 if ways.isEmpty() else still_to_come(step)
    while rest > tolerance:
        step = stored(step.join(ways, (step["kind"] == ways["kind"]) & (step["host"] == ways["from"]))
                      .groupBy(F.col("to").alias("host"), step["kind"])
                      .agg((damping * F.sum(F.col("mass") * F.col("share"))).alias("mass")), "step")
        steps.append(step)
        rest = still_to_come(step)
    reached = steps[0]
    for step in steps[1:]:
        reached = reached.unionByName(step)
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return reached.groupBy("host").agg(*by_kind)


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of
    ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    A rule's verdict stands. Other pages are blocked if their host's distrust
    exceeds its trust by more than ``max_distrust`` per page of the host. Pages
    without a host are allowed, since nothing speaks against them.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("_rule.verdict")
    hosts = stored(ruled.filter("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(verdict == "allow").alias("allowed"),
        F.count_if(verdict == "block").alias("blocked")), "hosts")
    scores = host_scores(hosts, stored(host_links(pages), "host-links"))
    known = stored(hosts.join(scores, "host", "left").select(
        "host", *(F.coalesce(F.col(k) / F.col("pages"), F.lit(0.0)).alias(k) for k in ("trust", "distrust"))), "host-scores")
    judged = F.when(F.col("distrust") - F.col("trust") > max_distrust, "block").otherwise("allow")
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "trust", "distrust")
