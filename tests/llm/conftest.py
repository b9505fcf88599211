"""Texts with nulls, empty and very long values, repeats and an extra column."""

import pytest


@pytest.fixture(scope="session")
def odd_texts(spark, odd_dir):
    """Rows of ``doc_id``, ``text``, ``source``, ``lang`` and an unrelated column."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    more = [(None, None, None, None), (7, "", "a", None), (7, "", "a", None), (9, " \n\t ", "a", "en"),
            (8, "one two three " * 30_000, "b", "en"), (None, "one two", None, "en")]
    return docs.union(spark.createDataFrame(more, docs.schema)).selectExpr("*", "1 as words").cache()


def key(value):
    """Sorts nulls first."""
    return (value is not None, value)
