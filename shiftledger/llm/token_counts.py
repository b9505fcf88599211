"""Running totals of documents and tokens, kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so they never have
to be recounted: an inserted document adds its count, a deleted one takes it
away, and a revised one does both. Changes are summed per batch and committed
once per batch id, however often a batch is retried.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import WordIds

KEYS = ("source", "lang", "tokenizer")
CHANGES = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
COMMITS = "batch_id string, attempt string, folded array<string>"


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Number of tokens of a whole text; 0 for null."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordIds(tokenizer_json)
        for texts in batches:
            yield pd.Series([len(words.encode(t)) // 4 for t in texts], dtype="int64")
    return count(text)


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Summed changes from documents (``source, lang, tokenizer, n_tokens``; others ignored).

    A revised document stands in ``deleted`` with its old count and in
    ``inserted`` with its new one. Null keys form groups of their own.
    """
    rows = [df.select(*KEYS, F.lit(sign).alias("n_docs"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
            for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    both = rows[0].union(rows[1]) if len(rows) == 2 else rows[0]
    return both.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _commits(spark: SparkSession, rollup: str) -> list:
    """All commit records, oldest attempt first: one per batch or compaction."""
    return sorted(_read(spark, f"{rollup}/commits", COMMITS).collect(), key=lambda r: r["attempt"])


def _live(commits: list) -> list[str]:
    """The attempts whose changes count. Of two for one batch the earlier does. A
    compaction stands for those it folded, unless an earlier one folded any of them."""
    batches, live = set(), set()
    for r in commits:
        if r["folded"] is None and r["batch_id"] not in batches:
            batches.add(r["batch_id"])
            live.add(r["attempt"])
        elif r["folded"] is not None and live.issuperset(r["folded"]):
            live = live.difference(r["folded"]) | {r["attempt"]}
    return sorted(live)


def _write(changes: DataFrame, rollup: str, batch_id: str | None, folded: list[str] | None) -> None:
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    changes.write.parquet(f"{rollup}/changes/{attempt}")
    changes.sparkSession.createDataFrame([(batch_id, attempt, folded)], COMMITS).coalesce(1) \
        .write.mode("append").parquet(f"{rollup}/commits")


def commit(changes: DataFrame, rollup: str, batch_id: str) -> bool:
    """Add a batch's summed changes to the rollup in folder ``rollup``.

    Returns False, without any work, if the batch was committed before. Each
    attempt writes a folder of its own and counts only once its one-line commit
    record is there, so a batch that fails half-way leaves no trace in the totals.
    """
    if any(r["batch_id"] == batch_id for r in _commits(changes.sparkSession, rollup) if r["folded"] is None):
        return False
    _write(changes, rollup, batch_id, None)
    return True


def compact(spark: SparkSession, rollup: str) -> None:
    """Fold all changes so far into one table of totals, so that reading them takes
    no longer the older the rollup is. Batches may be committed meanwhile; they count on top."""
    live = _live(_commits(spark, rollup))
    if len(live) > 1:
        _write(_summed(spark, rollup, live), rollup, None, live)


def _summed(spark: SparkSession, rollup: str, attempts: list[str]) -> DataFrame:
    paths = [f"{rollup}/changes/{attempt}" for attempt in attempts]
    changes = spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)
    return changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")) \
        .filter("n_docs <> 0 or n_tokens <> 0")


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches,
    without groups that are empty again. If two writers committed one batch at
    the same time, the earlier attempt counts."""
    return _summed(spark, rollup, _live(_commits(spark, rollup)))
