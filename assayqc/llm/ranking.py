"""Ranked lexical search of many queries over all documents, exact and without an inverted index.

A term adds its impact to the score of each document that holds it. Every document's impacts are folded into a short
sketch: its terms are hashed to coordinates, each of which keeps the greatest impact. Looking up a query's terms in
the sketch can only overestimate its score, and one matrix product looks up all queries in many documents. Documents
are then scored exactly in descending order of these bounds, until no bound reaches the worst document kept so far.

Texts are read once. What is kept of a document are the terms that some query asks for, with their counts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.llm.texts import map_texts, words
from assayqc.session import fresh_work_dir
from assayqc.sources.tables import table_path

TOP = 50

# Query terms searched together, repeats in other queries included. More queries are dealt into blocks of about this
# size, each of which reads the documents anew.
BLOCK_TERMS = 200_000

# Coordinates of a sketch, documents bounded by one matrix product, and documents scored at a time.
COORDINATES = 1024
SKETCHED = 4096
SCORED = 64

# A term's weight is a thousand times its inverse document frequency; half of a document's length counts.
WEIGHT_SCALE = 1000
IMPACT_SCALE = 1_000_000_000
LENGTH_PERCENT = 50


def matched_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc, n, terms, counts): a document's length, and places in the vocabulary of its terms with their counts."""
    def columns():
        place = {term: i for i, term in enumerate(vocabulary)}

        def convert(texts):
            sizes, terms, counts = [], [], []
            for text in texts:
                found = words(text)
                own = Counter(found)
                shared = own.keys() & place.keys()
                sizes.append(len(found))
                terms.append([place[t] for t in shared])
                counts.append([own[t] for t in shared])
            return sizes, terms, counts

        return convert

    return map_texts(docs, "doc", "text", "n long, terms array<int>, counts array<long>", columns)


class Scorer:
    """The best documents of each query, among those it is shown."""

    def __init__(self, queries: list[list[int]], vocabulary: list[bytes], weights: list[int], n_docs: int,
                 n_terms: int, top: int):
        self.queries, self.top = [np.array(sorted(q), np.int64) for q in queries], top
        self.n_docs, self.n_terms, self.weights = n_docs, n_terms, np.array(weights, np.int64)
        self.coordinate = np.array([xxhash.xxh3_64_intdigest(t) % COORDINATES for t in vocabulary], np.int64)
        # how many of a query's terms look at each coordinate
        self.lookups = np.zeros((COORDINATES, len(queries)))
        for i, query in enumerate(self.queries):
            np.add.at(self.lookups[:, i], self.coordinate[query], 1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        self.least = np.ones(len(queries))  # the lowest score that still counts

    def add(self, keys: np.ndarray, sizes: list[int], terms: np.ndarray, counts: np.ndarray, held: np.ndarray) -> None:
        """Show documents; ``held`` is how many of the terms and counts belong to each of them."""
        length = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.n_docs // self.n_terms for n in sizes], np.int64)
        doc = np.repeat(np.arange(len(keys)), held)
        impacts = self.weights[terms] * (IMPACT_SCALE * counts // (1000 * counts + 20 * length[doc]))
        sketch = np.zeros(len(keys) * COORDINATES)
        np.maximum.at(sketch, doc * COORDINATES + self.coordinate[terms], impacts.astype(float))
        # whole numbers far below 2^53, so the sums are exact
        bounds = (sketch.reshape(-1, COORDINATES) @ self.lookups).T
        place = doc * len(self.weights) + terms
        by_place = np.argsort(place)
        place, impacts = np.append(place[by_place], -1), np.append(impacts[by_place], 0)
        for i in np.flatnonzero((bounds.max(axis=1) >= self.least)).tolist():
            likely = np.flatnonzero(bounds[i] >= self.least[i])
            likely = likely[np.argsort(-bounds[i, likely])]
            for at in range(0, len(likely), SCORED):
                some = likely[at:at + SCORED]
                if bounds[i, some[0]] < self.least[i]:
                    break
                wanted = some[:, None] * len(self.weights) + self.queries[i]
                found = np.searchsorted(place[:-1], wanted)
                self._keep(i, keys[some], np.where(place[found] == wanted, impacts[found], 0).sum(axis=1))

    def _keep(self, query: int, keys: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        keys, scores = (np.append(a, b[good]) for a, b in zip(self.best[query], (keys, scores), strict=True))
        first = np.lexsort((keys, -scores))[:self.top]
        self.best[query] = keys[first], scores[first]
        if len(first) == self.top:
            self.least[query] = scores[first[-1]]


def _best_of_task(make):
    """(query, doc, score) of the best documents among the rows of a task, from (doc, n, terms, counts)."""
    def run(batches):
        scorer = make()
        for batch in (b.slice(i, SKETCHED) for b in batches for i in range(0, b.num_rows, SKETCHED)):
            lists = batch.column(2)
            scorer.add(batch.column(0).to_numpy(), batch.column(1).to_pylist(), lists.flatten().to_numpy().astype(np.int64),
                       batch.column(3).flatten().to_numpy(), np.diff(lists.offsets.to_numpy()))
        for i, (keys, scores) in enumerate(scorer.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i, np.int32)), pa.array(keys), pa.array(scores)],
                                             names=["query", "doc", "score"])
    return run


def _search_block(docs: DataFrame, items: list, folder: str, top: int) -> DataFrame:
    """(query, doc, score) of the best documents for each (item, terms); ``query`` is its place in the list."""
    spark = docs.sparkSession
    vocabulary = sorted({term for _, terms in items for term in terms})
    place = {term: i for i, term in enumerate(vocabulary)}
    queries = [[place[t] for t in terms] for _, terms in items]
    matched_terms(docs, vocabulary).write.parquet(folder)
    matched = spark.read.parquet(folder)
    n_docs, n_terms = matched.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = dict(matched.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = [int(WEIGHT_SCALE * np.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
    likely = matched.where((F.size("terms") > 0) & F.col("doc").isNotNull())
    best = likely.select("doc", "n", "terms", "counts").mapInArrow(
        _best_of_task(lambda: Scorer(queries, vocabulary, weights, n_docs, n_terms or 1, top)),
        "query int, doc long, score long")
    # the best of some tasks first, so that no task sorts those of all
    for group in ([F.col("query"), F.col("doc") % 64], [F.col("query")]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return best


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", top: int = TOP) -> DataFrame:
    """(item, rank, doc, score): the ``top`` documents with the highest scores above 0 for each query.

    Terms are lower-cased words (A-Z only) of letters, digits and non-ASCII characters. Equal scores rank by key.
    Queries that share an id, a missing one too, are one query with the terms of all; each term counts once.
    Documents have integer keys; those without one count in the statistics but cannot be named. Repeated documents
    rank one by one. Missing and empty texts have no terms; queries without results have no rows.
    """
    work = fresh_work_dir(docs.sparkSession, "search")
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    queries = queries.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    (map_texts(queries, "item", "text", "terms array<binary>", lambda: lambda texts: [[sorted(set(words(t))) for t in texts]])
     .select("item", F.explode("terms").alias("term")).distinct().write.parquet(f"{work}/queries"))
    asked = docs.sparkSession.read.parquet(f"{work}/queries")
    blocks = max(1, -(-asked.count() // BLOCK_TERMS))
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).groupBy("item").agg(F.collect_list("term").alias("terms"))
        items = [(row.item, [bytes(t) for t in row.terms]) for row in block.toLocalIterator()]
        names = docs.sparkSession.createDataFrame([(n, name) for n, (name, _) in enumerate(items)],
                                                  f"query int, item {asked.schema['item'].dataType.simpleString()}")
        best = _search_block(docs, items, f"{work}/terms-{i}", top)
        best.join(names, "query").select("item", "rank", "doc", "score").write.mode("append").parquet(f"{work}/best")
    return docs.sparkSession.read.parquet(f"{work}/best")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder's ``documents`` table for each text of its ``benchmark`` table."""
    found = search(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark")))
    return found.withColumnsRenamed({"item": "item_id", "doc": "doc_id"})


RANKED_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents WHERE doc_id IS NOT NULL),
s AS (SELECT count(*) AS docs, sum(len(terms))::BIGINT AS n FROM d WHERE len(terms) > 0),
w AS (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM d),
tf AS (SELECT doc_id, n, term, count(*) AS tf FROM w GROUP BY ALL),
df AS (SELECT term, floor(1000 * ln((2 * any_value(s.docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
       FROM tf, s GROUP BY term),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
r AS (
  SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * tf.n * s.docs) // s.n))))::BIGINT AS score
  FROM q JOIN df USING (term) JOIN tf USING (term), s GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 50
"""
