"""Held-out accuracy, and the density against numpy's own formula."""

import numpy as np
from pyspark.sql import functions as F

from assayqc.llm.quality import STATISTICS, QuadraticModel, score_quality, scored_documents, statistics
from tests.conftest import folder


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(folder("sf0.1") + "/labels.parquet")
    rows = scored_documents(spark, folder("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    for quality, least in ((0, 0.9), (1, 0.98)):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert len(own) > 50 and sum(own) / len(own) >= least


def test_scores_follow_the_normal_density():
    rng = np.random.default_rng(0)
    samples = [rng.normal(k, 1 + k, (500, 3)) for k in (0, 1)]
    model = QuadraticModel.fit(np.array([500., 500.]), np.array([s.sum(0) for s in samples]),
                               np.array([s.T @ s for s in samples]), shrinkage=0, ridge=0)
    at = np.array([0.3, -1.0, 2.0])
    density = []
    for s in samples:
        mean, cov = s.mean(0), np.cov(s.T, bias=True)
        density.append(np.exp(-(at - mean) @ np.linalg.inv(cov) @ (at - mean) / 2) / np.sqrt(np.linalg.det(cov)))
    assert np.isclose(model.score(at[None])[0], density[1] / sum(density))


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n", "x", "a " * 100_000, "Some text."]
    assert all(np.isfinite(statistics(t and t.encode())).all() and len(statistics(None)) == len(STATISTICS) for t in texts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    some = spark.createDataFrame([(i, i % 2) for i in range(6)] + [(3, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, some).collect())
    assert score_quality(docs.where(F.lit(False)), some).count() == 0
