"""The stages of the corpus pipeline on whole small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from shiftledger.llm.near_duplicates import near_duplicate_groups
from shiftledger.llm.packing import sequence_ids
from shiftledger.llm.secret_scan import read_ranks, secret_spans


def test_each_stage_keeps_columns_and_takes_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").cache()
    total = docs.count()
    good = corpus_pipeline.keep_good_quality(spark, docs, mid_dir)
    assert good.columns == docs.columns and 0.7 * total < good.count() < total

    single = corpus_pipeline.drop_near_duplicates(spark, docs, mid_dir).cache()
    groups = near_duplicate_groups(docs)
    assert single.columns == docs.columns
    assert {r[0] for r in single.select("doc_id").collect()} == {r[0] for r in groups.select("component_id").distinct().collect()}

    clean = corpus_pipeline.drop_contaminated(spark, docs, mid_dir)
    assert clean.columns == docs.columns and 0.7 * total < clean.count() < total

    redacted = corpus_pipeline.redact_secrets(spark, docs, mid_dir)
    assert redacted.columns == docs.columns and redacted.count() == total
    assert redacted.filter(F.size(secret_spans("text", read_ranks())) > 0).count() == 0


def test_rows_without_ids_and_repeats(spark, mid_dir):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(None, long), (None, "other text here"), (3, long), (3, long), (2, long + " x"), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, None, "s", 0, 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, row int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, mid_dir)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "5", "None"]


def test_only_rows_with_a_passage_are_dropped(spark, mid_dir):
    passage = spark.read.parquet(f"{mid_dir}/benchmark.parquet").filter("size(split(text, ' ')) > 12").first()["text"]
    rows = [(None, passage), (None, "clean without id"), (3, f"before {passage} after"), (3, "clean with the same id"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, mid_dir)
    assert sorted(map(str, (r["text"] for r in kept.collect()))) == ["None", "clean with the same id", "clean without id"]


def test_short_items_drop_nothing(spark, scratch):
    items = [("a", "the"), ("b", "one two three four five six seven eight nine"), ("c", "É1 two, three FOUR five six-seven eight nine ten")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["the cat", items[1][1] + " more", "so É1 two three four five six seven eight nine ten", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]


def test_whole_run(spark, small_dir):
    placed = corpus_pipeline.run(spark, small_dir)
    assert placed.count() > 50 and placed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
    lengths = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    whole = sequence_ids(placed).join(lengths, "sequence_id")
    assert whole.count() > 1 and whole.filter("octet_length(ids) <> 4 * length").isEmpty()
