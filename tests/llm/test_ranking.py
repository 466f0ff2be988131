"""Ranked documents against SQL that scores every document."""

import duckdb
import pytest

from assayqc.llm import ranking
from tests.conftest import assert_same_rows, duck_rows, folder, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder(tables)}/{name}.parquet')")
    assert_same_rows(spark_rows(ranking.ranked_documents(spark, folder(tables))), duck_rows(con, ranking.RANKED_DOCUMENTS_SQL))


# made-up texts: ties, a repeated row, missing keys and texts, queries that share an id or have none
DOCS = [(3, "red fox"), (1, "Red fox!"), (2, "red"), (2, "red"), (None, "red fox red"), (4, None), (5, "")]
QUERIES = [("q", "fox"), ("q", "RED red"), (None, "fox"), ("none", None), ("other", "wolf")]


def test_small_tables(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "rank long, score string").selectExpr("*", "1 as terms")
    queries = spark.createDataFrame(QUERIES, "query string, doc string")
    names = {"key": "rank", "text": "score", "item": "query", "item_text": "doc"}
    for size in (200_000, 1):  # one block, then several
        monkeypatch.setattr(ranking, "BLOCK_TERMS", size)
        rows = [tuple(r)[:3] for r in ranking.search(docs, queries, **names).collect()]
        assert_same_rows(rows, [("q", 1, 1), ("q", 2, 3), ("q", 3, 2), ("q", 4, 2), (None, 1, 1), (None, 2, 3)])
    for some, asked in ((docs.limit(0), queries), (docs, queries.limit(0))):
        assert ranking.search(some, asked, **names).count() == 0
