"""The whole pipeline over the small tables, and its stages over rows with missing values."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from assayqc.llm.quality import held_out
from tests.conftest import folder


def test_run(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(folder("sf0.01") + "/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder("sf0.01")).collect()
    assert len(docs) / 2 < len({r.doc_id for r in rows}) == len(rows) < len(docs)
    assert all(len(r.ids) == 4 * r.n_tokens and len(r.decoded) <= len(docs[r.doc_id]) for r in rows)
    assert sum(r.decoded == docs[r.doc_id] for r in rows) > 0.8 * len(rows)


def test_stages_keep_columns_and_take_odd_rows(spark):
    docs = spark.read.parquet(folder("odd") + "/documents.parquet")
    odd = docs.unionByName(docs.limit(5)).unionByName(docs.sparkSession.createDataFrame(
        [(None, None, None, None, None), (-1, "", None, "s", 0)], docs.schema))
    for rows in (odd, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder("odd"))
            assert kept.dtypes == docs.dtypes and kept.count() <= rows.count()
        assert corpus_pipeline.encode(spark, rows, folder("odd")).count() == rows.count()


# made-up ids: missing for some documents, and one shared by all others
def test_missing_and_shared_ids_lose_and_pass_nothing(spark):
    docs = spark.read.parquet(folder("sf0.01") + "/documents.parquet")
    mixed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, -1).cast("long"))
    texts = lambda rows: Counter(r.text for r in rows.select("text").collect())
    kept = texts(corpus_pipeline.keep_one_of_each_group(spark, docs, folder("sf0.01")))
    got = texts(corpus_pipeline.keep_one_of_each_group(spark, mixed, folder("sf0.01")))
    assert got.total() == kept.total() > docs.count() / 2
    clean = texts(corpus_pipeline.drop_contaminated(spark, docs, folder("sf0.01")))
    assert texts(corpus_pipeline.drop_contaminated(spark, mixed, folder("sf0.01"))) == clean != texts(docs)
    good = corpus_pipeline.keep_good(spark, docs, folder("sf0.01"))
    poor = docs.join(good, "doc_id", "left_anti").limit(5)
    shared = docs.unionByName(poor.withColumn("doc_id", F.lit(good.where(held_out()).first().doc_id)))
    assert texts(corpus_pipeline.keep_good(spark, shared, folder("sf0.01"))) == texts(good)
