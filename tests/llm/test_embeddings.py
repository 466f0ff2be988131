"""Recall and precision against all pairs, with copies, odd vectors and buckets cut into parts."""

import numpy as np
import pytest

from assayqc.llm import embeddings
from assayqc.llm.embeddings import STRANGERS, bucket_codes, near_duplicate_embeddings, near_duplicate_vectors, table_plan
from tests.conftest import folder
from tests.llm.test_simhash import slow_groups


def slow_links(rows):
    good = [(k, v) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = np.array([np.array(v, float) / np.linalg.norm(np.array(v, float)) for _, v in good])
    close = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    return [(good[a][0], good[b][0]) for a, b in close.tolist()]


@pytest.mark.parametrize("block", [embeddings.BLOCK_ROWS, 7])
def test_tight_groups_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.01).tolist()) for i in range(300)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0, None] * 8), (904, [float("nan")] * 16),
             (905, [float("inf")] * 16), (906, [1e300] * 16), (907, [2e300] * 16)]
    frame = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<double>, id int")
    pairs = slow_links([r for r in rows if r[0] < 906]) + [(906, 907)]
    groups = slow_groups([k for k, _ in rows], pairs)
    counts = np.bincount(np.array(pairs).ravel(), minlength=908)
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(frame).collect()}
    assert got == {k: (counts[k], groups[k], groups[k] == k) for k, _ in rows}


def test_recall(spark):
    rows = [(r.vec_id, r.embedding) for r in
            spark.read.parquet(folder("sf0.1") + "/embeddings.parquet").select("vec_id", "embedding").collect()]
    pairs = slow_links(rows)
    got = near_duplicate_embeddings(spark, folder("sf0.1")).collect()
    assert len(got) == len(rows) and 0.95 * 2 * len(pairs) <= sum(r.n_links for r in got) <= 2 * len(pairs)


@pytest.mark.parametrize("vectors", [20_000, 10_000_000])
def test_tables_for_any_number_of_vectors(vectors):
    """Close pairs still meet, and unrelated vectors in a bucket stay few."""
    projections, tables = table_plan(vectors)
    rng = np.random.default_rng(vectors)
    one, other = np.linalg.qr(rng.normal(size=(2_000, 64, 2)))[0].transpose(2, 0, 1)
    near = 0.9 * one + np.sqrt(1 - 0.81) * other
    codes = [bucket_codes(v, projections, tables) for v in (one, near, other)]
    assert (codes[0] == codes[1]).any(axis=1).mean() > 0.95
    assert (codes[0] == codes[2]).mean() * vectors < 2 * STRANGERS


def test_more_vectors_use_more_tables(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "STRANGERS", 0.01)
    test_recall(spark)


def test_empty_table(spark):
    assert not near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()
