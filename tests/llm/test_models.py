"""Quality and toxicity models by their accuracy on documents kept from training."""

import numpy as np
import pytest

from shiftledger.llm import quality_classifier, toxicity
from shiftledger.llm.labelled import held_out


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    folder = mid_dir.replace("sf0.01", "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def area(rows):
    """Chance that a positive scores above a negative."""
    yes, no = ([s for y, s in rows if bool(y) == want] for want in (True, False))
    no = np.sort(no)
    return float(np.mean((np.searchsorted(no, yes) + np.searchsorted(no, yes, "right")) / 2 / len(no)))


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    trees = quality_classifier.fit(docs, labels)
    scored = docs.filter(held_out("doc_id")).join(labels, "doc_id").select("quality", quality_classifier.quality_score("text", trees).alias("s"))
    rows = [(r["quality"], r["s"]) for r in scored.collect()]
    assert area(rows) > 0.97 and np.mean([(s >= 0.5) == bool(y) for y, s in rows]) > 0.95


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.fit(docs, labels)
    scored = docs.filter(held_out("doc_id")).join(labels, "doc_id").select("toxic", toxicity.severity("text", model).alias("s"))
    rows = [(r["toxic"], r["s"]["expected"], r["s"]["toxic"] >= model.cut) for r in scored.collect()]
    assert area([r[:2] for r in rows]) > 0.95
    assert np.mean([found for toxic, _, found in rows if toxic]) > 0.8
    assert np.mean([found for toxic, _, found in rows if not toxic]) < 0.02
    assert (np.diff(model.thresholds) > 0).all()


def test_trees_separate_what_a_threshold_separates():
    x = np.random.default_rng(0).normal(size=(2000, 3))
    y = ((x[:, 1] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    score = quality_classifier.grow(x, y).score(x)
    assert ((score > 0.5) == (y > 0)).mean() > 0.97


def test_ordinal_model_recovers_order():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 2))
    place = x @ np.array([2.0, -1.0]) + rng.logistic(size=4000)
    weights, cuts = toxicity.fit_thresholds(x, (place > 0).astype(int) + (place > 2), 2, 1500)
    assert np.allclose(weights, [2, -1], atol=0.2) and np.allclose(cuts, [0, 2], atol=0.2)


def test_odd_texts_and_missing_labels(spark, odd_texts, tables):
    none = tables[1].limit(0)
    trees, model = quality_classifier.fit(odd_texts, none), toxicity.fit(odd_texts, none)
    scored = odd_texts.select(quality_classifier.quality_score("text", trees).alias("q"), toxicity.severity("text", model).alias("t")).collect()
    assert len(scored) == odd_texts.count()
    assert {r["q"] for r in scored} == {0.5} and max(r["t"]["expected"] for r in scored) < 1e-6
