"""Totals kept by changes against a recount."""

import os

import pytest
from tokenizers import Tokenizer

from shiftledger.llm.token_counts import COMMITS, commit, compact, signed_changes, token_count, totals
from shiftledger.llm.tokens import read_tokenizer

COLUMNS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def rows(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_inserts_revisions_and_deletes_are_committed_once(spark, scratch):
    rollup = os.path.join(scratch, "rollup")
    assert totals(spark, rollup).count() == 0
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", None)], COLUMNS)
    assert commit(signed_changes(inserted=old), rollup, "2024-01-01")
    assert not commit(signed_changes(inserted=old), rollup, "2024-01-01")
    assert rows(totals(spark, rollup)) == {("a", "en", "v1"): (2, 15), (None, "de", "v1"): (1, 0)}
    revised = spark.createDataFrame([(1, "a", "en", "v2", 12)], COLUMNS)
    assert commit(signed_changes(inserted=revised, deleted=old.filter("doc_id <> 2")), rollup, "2024-01-02")
    assert rows(totals(spark, rollup)) == {("a", "en", "v1"): (1, 5), ("a", "en", "v2"): (1, 12)}


def test_an_attempt_without_its_record_does_not_count(spark, scratch):
    rollup = os.path.join(scratch, "rollup")
    one = spark.createDataFrame([(1, "a", "en", "v1", 10)], COLUMNS)
    changes = signed_changes(inserted=one)
    changes.write.parquet(f"{rollup}/changes/0")
    assert totals(spark, rollup).count() == 0
    assert commit(changes, rollup, "b")
    assert rows(totals(spark, rollup)) == {("a", "en", "v1"): (1, 10)}


def test_counts_are_those_of_the_tokenizer(odd_texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for r in odd_texts.select("text", token_count("text", read_tokenizer()).alias("n")).collect():
        assert r["n"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)


def test_compaction_changes_no_total(spark, scratch):
    rollup = os.path.join(scratch, "rollup")
    compact(spark, rollup)
    batches = [spark.createDataFrame([(i, "ab"[i % 2], "en", "v1", 10 + i)], COLUMNS) for i in range(4)]
    for i, batch in enumerate(batches[:3]):
        assert commit(signed_changes(inserted=batch), rollup, str(i))
    before = rows(totals(spark, rollup))
    folded = [r["attempt"] for r in spark.read.parquet(f"{rollup}/commits").collect()]
    compact(spark, rollup)
    assert rows(totals(spark, rollup)) == before == {("a", "en", "v1"): (2, 22), ("b", "en", "v1"): (1, 11)}
    assert not commit(signed_changes(inserted=batches[1]), rollup, "1")

    # A second compaction of the same batches, from a writer that ran at the same time, is left out.
    totals(spark, rollup).write.parquet(f"{rollup}/changes/9999")
    spark.createDataFrame([(None, "9999", folded)], COMMITS).write.mode("append").parquet(f"{rollup}/commits")
    assert rows(totals(spark, rollup)) == before
    assert commit(signed_changes(inserted=batches[3], deleted=batches[1]), rollup, "3")
    compact(spark, rollup)
    assert rows(totals(spark, rollup)) == {("a", "en", "v1"): (2, 22), ("b", "en", "v1"): (1, 13)}
