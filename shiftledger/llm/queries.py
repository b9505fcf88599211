"""The corpus operators applied to whole tables of a data folder.

Every function takes the session and a folder of Parquet tables and returns one
row per document or page, with digests in place of long outputs so that results
can be compared cheaply.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.output import new_output_dir, stored
from . import (centroid_clustering, decontamination, embedding_duplicates, near_duplicates, packing, quality_classifier, quality_rules,
               repeated_runs, secret_scan, toxicity, url_trust, warc)
from .labelled import held_out
from .tokens import read_tokenizer


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), read_tokenizer())
    # Only checksums of the ids are asked for, so the ids themselves go no further.
    narrow = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-checksums")
    placed = packing.place_in_sequences(narrow)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict for every page."""
    return url_trust.judge_pages(_table(spark, sf_dir, "pages"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which items."""
    index = decontamination.build_index(_table(spark, sf_dir, "documents"))
    found = decontamination.find_passages(index, _table(spark, sf_dir, "benchmark"))
    exact = F.filter("matches", lambda m: m["exact"])
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
    hit = decontamination.words_covered(exact)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.size(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).cast("long").alias("n_items_nearby"))


def toxic_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity grade of every document, and whether it is toxic at all."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", toxicity.severity("text", model).alias("severity"))
    return scored.select("doc_id", F.col("severity.expected").alias("expected_severity"),
                         F.col("severity.toxic").alias("toxic_score"), (F.col("severity.toxic") >= model.cut).alias("toxic"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the rules by itself, and whether it is kept."""
    longs = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(_table(spark, sf_dir, "documents")).select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in longs), "base_failed", "kept", "failure_rate")


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where they are."""
    spans = secret_scan.secret_spans("text", secret_scan.read_ranks())
    found = _table(spark, sf_dir, "documents").select("doc_id", spans.alias("found"))
    kinds = {"n_assign": 0, "n_access": 1, "n_hex": 2, "n_random": 3}
    by_form = F.filter("found", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        # The function takes one parameter only: Spark would fill a second one with the span's position.
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(name) for name, kind in kinds.items()),
        F.sha2(secret_scan.spans_text(by_form), 256).alias("base_sha256"), secret_scan.spans_text(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood that each document is of good quality."""
    docs = _table(spark, sf_dir, "documents")
    trees = quality_classifier.fit(docs, _table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_classifier.quality_score("text", trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and return one row per capture."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(warc.page_records(_table(spark, sf_dir, "pages")), path)
    read = warc.read_archives(spark, path)
    revisit = F.col("warc_type") == "revisit"
    records = stored(read.withColumns({
        "payload_digest": F.when(revisit, F.regexp_replace("payload_digest", "^sha256:", "")).otherwise(F.sha2("payload", 256)),
        "payload_bytes": F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload").cast("long")),
        "payload": F.when(F.col("warc_type").isin("request", "metadata"), F.col("payload"))}), "records")
    page = F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"pageId: (-?\d+)", 1)
    captures = stored(warc.assemble_captures(records).select("response.*", page.alias("page"))
                      .withColumn("page_id", F.expr("try_cast(page as long)")).drop("page", "payload"), "captures")
    originals = captures.join(captures.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi") \
        .groupBy(F.col("record_id").alias("refers_to")).agg(F.min("page_id").alias("original"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), F.col("original").alias("refers_to"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every 64-dimensional vector, after five rounds."""
    integers = stored(centroid_clustering.to_integers(_table(spark, sf_dir, "embeddings"), 64), "integer-vectors")
    centroids = centroid_clustering.fit(integers, 40, 5, seed="2")
    schema = "cluster int, cluster_inertia long, centroid_sha256 string"
    if not len(centroids):
        return integers.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    placed = stored(centroid_clustering.assign(integers, centroids), "clustered-vectors")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance")).collect()
    clusters = spark.createDataFrame([(c, d, sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, d in sums], schema)
    total = sum(d for _, d in sums) if all(d is not None for _, d in sums) else None
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def repeats_of_documents(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the one with the most periods, and digests of all runs and of the collapsed text."""
    longer = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    found = repeated_runs.collapse_repeats(docs).withColumn("top", longer)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many vectors of its label each one nearly repeats, and the smallest id of its group; that vector is kept."""
    found = embedding_duplicates.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
