"""Quality rules on documents, and on the hosts that publish them.

Each document is measured and judged by fixed rules. How often a host's
documents fail is then estimated with a beta prior fitted to all hosts, so a
host with few documents is judged mostly by what is usual, and documents of
hosts that mostly fail are dropped even if they pass by themselves. Everything
runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5
SPACE = " \t\n\x0b\f\r"


def _items(text: Column, separator: str) -> Column:
    """Parts of a text between separators; none for an empty text."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, separator))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the counts the rules need, one row per row of ``docs``.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hashes, within one
    text only. Null texts count as empty; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Each step is a projection of its own, so no array is computed twice.
    split = docs.select("doc_id", "source", _items(F.btrim(text, F.lit(SPACE)), r"\s+").alias("words"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                        F.filter(_items(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"))
    windows = F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        "doc_id", "source", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    ordered = counted.withColumn("ordered", F.when(some, F.sort_array(placed))).drop("windows")
    repeated = F.filter("ordered", lambda w, i: F.coalesce(
        (w["window"] == F.get("ordered", i - 1)["window"]) | (w["window"] == F.get("ordered", i + 1)["window"]), F.lit(False)))
    starts = ordered.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("ordered")
    seen = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate("starts", seen, lambda s, at: F.struct(
        at.alias("last"), (s["total"] + F.least(F.lit(3), at - s["last"])).alias("total")), lambda s: s["total"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def fails_rules() -> Column:
    """Whether a measured document breaks a rule by itself."""
    return (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words").cast("long") > MAX_REPEATED_PERCENT * F.col("n_words").cast("long"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``source, failure_rate``: each host's share of documents with
    ``base_failed``, shrunk towards all hosts' by a beta prior.

    The prior matches the mean and the spread of the hosts' rates beyond what
    chance explains. If chance explains all of it, every host gets the mean.
    """
    hosts = stored(judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")), "hosts")
    all_hosts = hosts.agg(F.sum("failed") / F.sum("n")).first()[0] or 0.0
    off = F.pow(F.col("failed") / F.col("n") - F.lit(all_hosts), F.lit(2))
    spread = hosts.agg(F.avg(off - F.lit(all_hosts * (1 - all_hosts)) / F.col("n"))).first()[0] or 0.0
    chance = all_hosts * (1 - all_hosts)
    weight = max(chance / spread - 1, 0.0) if spread > 1e-9 else 1e9
    return hosts.select("source", ((F.col("failed") + F.lit(all_hosts * weight)) / (F.col("n") + F.lit(weight))).alias("failure_rate"))


def judge(docs: DataFrame, max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measures of every document with ``base_failed``, its host's
    ``failure_rate`` and ``kept``. Documents without a source share one host."""
    judged = stored(measure(docs).withColumn("base_failed", fails_rules()), "measured")
    hosts = host_rates(judged).withColumnRenamed("source", "_host")
    return judged.join(stored(hosts, "host-rates"), F.col("source").eqNullSafe(F.col("_host")), "left").drop("_host") \
        .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= max_host_failures))
