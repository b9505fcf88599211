"""Rule measures against a plain count, and host rates against the formula."""

import re
from collections import Counter

from shiftledger.llm.quality_rules import fails_rules, judge, measure

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark, odd_texts, mid_dir):
    for docs in (odd_texts, spark.read.parquet(f"{mid_dir}/documents.parquet")):
        rows = measure(docs).collect()
        got = sorted((r["doc_id"] is not None, r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
                     for r in rows)
        assert got == sorted((r["doc_id"] is not None, r["doc_id"], *plain(r["text"])) for r in docs.collect())


def test_hosts_that_mostly_fail_lose_all_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(h * 100 + i, good if i % 10 or h % 2 else bad, f"good{h}") for h in range(8) for i in range(40)]
    rows += [(5000 + i, good if i < 4 else bad, "bad") for i in range(40)] + [(6000, bad, None), (6001, good, "new")]
    judged = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(judged) == len(rows)
    assert not judged[5000]["base_failed"] and not judged[5000]["kept"]
    assert judged[1]["kept"] and judged[6001]["kept"] and not judged[6000]["kept"]
    assert 0.02 < judged[6001]["failure_rate"] < judged[6000]["failure_rate"] < 1
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge(empty).count() == 0


def test_counts_of_extremely_long_texts(spark):
    measured = spark.createDataFrame([(2_000_000_000, 1_999_999_999), (2_000_000_000, 1_000_000_000)], "n_words int, n_repeat_words int")
    assert [r[0] for r in measured.select(fails_rules()).collect()] == [True, False]
