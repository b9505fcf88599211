"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept. Its result is written as
Parquet and read again for the next, so a failed stage never repeats the ones
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import decontamination, near_duplicates, packing, quality_classifier, secret_scan
from shiftledger.sources.output import stored

# Words as decontamination splits them: ASCII letters and digits, and all other characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, scores under one half."""
    trees = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_classifier.quality_score("text", trees) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return near_duplicates.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a ``benchmark`` item.

    A passage has ten words. Items with fewer drop nothing: a few common words
    occur in clean text too. Every row is judged by its own text, also if its id
    is missing or repeated.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").filter(F.regexp_count("text", F.lit(WORD)) >= decontamination.WINDOW_WORDS)
    marked = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents", "zstd")
    index = decontamination.build_index(marked.select(F.col("row").alias("doc_id"), "doc.text"))
    found = decontamination.find_passages(index, items)
    tainted = stored(found.filter(F.exists("matches", lambda m: m["exact"])).select(F.col("doc_id").alias("row")), "contaminated")
    return marked.join(tainted, "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random strings in the texts; every document stays."""
    return secret_scan.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in sequences of 4096, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
