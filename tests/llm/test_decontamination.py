"""Passage search against a scan of every document for every passage."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import build_index, find_passages, split_words, words_covered

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, window):
    """Per document: words, words hit, and items found."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[at:at + window]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        out.append((doc_id is not None, doc_id, len(words), len(hit), tuple(sorted(found))))
    return sorted(out)


def search(docs, items, window=10, **options):
    index = build_index(docs, options.pop("segment_bytes", 6_000_000))
    exact = F.filter("matches", lambda m: m["exact"])
    found = find_passages(index, items, window, **options).select("doc_id", "n_words", exact.alias("e"), words_covered(exact).alias("n_hit"))
    return sorted((r["doc_id"] is not None, r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted({m["item_id"] for m in r["e"]})))
                  for r in found.collect())


def test_words():
    text = "A-b_c, É1\u00a0x\x7f\u2028y"
    assert [w.decode() for w in split_words(text)] == words_of(text)


@pytest.mark.parametrize("options", [{}, {"segment_bytes": 200, "block_words": 5}, {"slop": 0}])
def test_short_vocabulary_with_many_hits(spark, options):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(80)] + [(3, None), (None, "a b c d"), (5, "")]
    items = [(i, text(rng.randrange(9))) for i in range(12)] + [(50, None), (51, "")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5, **options)
    assert got == scan(docs, items, 5)


def test_whole_tables(spark, mid_dir, odd_texts):
    items = spark.read.parquet(f"{mid_dir}/benchmark.parquet")
    for docs, hits in ((spark.read.parquet(f"{mid_dir}/documents.parquet"), 10), (odd_texts, 0)):
        got = search(docs, items)
        assert sum(row[3] > 0 for row in got) >= hits
        assert got == scan(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)


def test_proximity_matches_allow_small_shifts(spark):
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x alpha beta gamma delta"), (2, "alpha beta very gamma delta"), (3, "delta beta gamma x alpha")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: [m["exact"] for m in r["matches"]] for r in find_passages(build_index(docs), item, slop=1).collect()}
    assert found == {1: [True], 2: [False], 3: []}
    assert find_passages(build_index(docs.limit(0)), item).count() == 0
