"""Word differences between sources against SQL and a term-by-term version."""

import random

import duckdb
import numpy as np
import pytest

from assayqc.llm import divergence
from tests.conftest import assert_same_rows, duck_rows, folder, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder(tables)}/documents.parquet')")
    assert_same_rows(spark_rows(divergence.diverging_sources(spark, folder(tables))),
                     duck_rows(con, divergence.SOURCE_DIVERGENCE_SQL))


def test_runs_give_the_sums_of_single_terms():
    dice = random.Random(3)
    counts = np.array([[dice.choice([0, 0, 1, 2, 10 ** 12]) for _ in range(4)] for _ in range(300)])
    totals = (counts.sum(axis=0) + 5 * len(counts)).tolist()
    share = [[10 ** 9 * (int(c) + 5) // t + 1 for c, t in zip(row, totals)] for row in counts]
    got = divergence.compare_columns(counts, totals)
    for a in range(4):
        for b in range(a + 1, 4):
            assert got[a, b] == sum(abs(row[a] - row[b]) for row in share)


# made-up documents: missing values, a repeated row, a source without terms
ROWS = [("xx", "a", "Dog dog cat"), ("xx", "a", "Dog dog cat"), ("xx", "b", "dog-cat 12 bird"), ("xx", "c", None),
        ("xx", None, "dog"), (None, "a", "alone"), (None, "b", "")]


def test_small_tables(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "lang string, source string, term string").selectExpr("*", "1 as value", "2 as rank")
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 1)
    rows = [tuple(r) for r in divergence.source_divergence(docs, text="term", min_docs=2, top_terms=1).collect()]
    # kept in xx: dog (6 times in 4 documents) and cat (3 in 3); shares of a are 9 and 7 of 16, of c 5 and 5 of 10
    assert ("xx", "a", "pair", "c", 62_500_000 * 2, 3) in rows or ("xx", "a", "pair", "c", 62_500_000 * 2, 2) in rows
    assert ("", "a", "pair", "b", 0, 1) in rows and ("", "b", "pair", "a", 0, 1) in rows
    assert {r[1] for r in rows if r[0] == "xx" and r[2] == "pair"} == {"a", "b", "c", ""}
    assert all(r[5] == 1 for r in rows if r[2] == "term")
    assert divergence.source_divergence(docs.limit(0), text="term").count() == 0
