"""Bounded samples of labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: every third by CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id, text, label`` of about ``max_rows`` labelled documents at most,
    none of them held out: a pseudo-random choice by id, the same on every run.
    A document labelled more than once takes its lowest label."""
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id")) \
        .groupBy("doc_id").agg(F.min(label).alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    sample = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
