"""How the sources of each language differ in their words, exactly and for every pair.

Each source gives every common term of its language a smoothed share, in billionths. The distance of two sources is
the sum of the differences of these shares over all terms. Most terms are rare, so many have equal counts: the
vocabulary is reordered until terms of equal counts stand together, every source's column of counts is run-length
encoded, and for each pair only the stretches between run boundaries are compared, each weighted by its length.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.session import checkpoint_root
from assayqc.sources.tables import table_path

MIN_DOCS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50

# Different terms that a task counts before it passes them on, and cells of a table of counts compared at once.
COUNTED_TERMS = 300_000
CELLS = 4_000_000

# A-Z become lower case; every byte that is no ASCII letter and below 128 separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _count_terms(batches):
    """(lang, source, term, count, docs) of many documents at a time, from rows of (lang, source, text)."""
    names = ["lang", "source", "term", "count", "docs"]
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted():
        for (lang, source), (counts, docs) in held.items():
            terms, n = pa.array(counts, pa.binary()).cast(pa.string()), len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, n), pa.repeat(source, n), terms, pa.array(counts.values(), pa.int64()),
                 pa.array([docs[t] for t in counts], pa.int64())], names=names)
        held.clear()

    size = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            terms = text.as_py().translate(_TERM_BYTES).split()
            counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            counts.update(terms)
            docs.update(set(terms))
            size += len(counts)
            if size > COUNTED_TERMS:
                yield from counted()
                size = 0
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, in whole numbers that cannot overflow."""
    scaled = F.lit(SCALE).cast("decimal(10)") * (count + SMOOTHING).cast("decimal(20)")
    return F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20)")) + 1


def _run_starts(column: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(column[1:] != column[:-1]) + 1)


def compare_columns(counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """Sum of the differences in share between every two columns (a < b) of a table with a row per term.

    ``totals`` are the divisors of the columns' shares.
    """
    n, sources = counts.shape
    starts = [_run_starts(np.sort(c)) for c in counts.T]
    # the column with the fewest different counts orders the terms first
    counts = counts[np.lexsort(counts[:, np.argsort([-len(s) for s in starts], kind="stable")].T)]
    starts = [_run_starts(c) for c in counts.T]
    shares = [np.array([SCALE * (c + SMOOTHING) // total + 1 for c in counts[s, i].tolist()])
              for i, (s, total) in enumerate(zip(starts, totals, strict=True))]
    sums = np.zeros((sources, sources), np.int64)
    for a, b in combinations(range(sources), 2):
        cuts = np.union1d(starts[a], starts[b])
        of_a, of_b = (shares[i][np.searchsorted(starts[i], cuts, "right") - 1] for i in (a, b))
        sums[a, b] = np.abs(of_a - of_b) @ np.diff(cuts, append=n)
    return sums


def _compare_sources(groups: dict[str, list[tuple[str, int]]]):
    """(lang, a, b, value) for pairs of sources, over the terms of a task; rows are (lang, cells)."""
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                names, totals = zip(*groups[lang], strict=True)
                place = {name: i for i, name in enumerate(names)}
                rows = np.flatnonzero(langs == lang)
                step = max(1, CELLS // len(names))
                for at in range(0, len(rows), step):
                    part = rows[at:at + step]
                    counts = np.zeros((len(part), len(names)), np.int64)
                    for i, cells in enumerate(batch.column(1).take(pa.array(part)).to_pylist()):
                        for cell in cells:
                            counts[i, place[cell["source"]]] = cell["count"]
                    sums[lang] = sums.get(lang, 0) + compare_columns(counts, totals)
        for lang, values in sums.items():
            a, b = np.triu_indices(len(values), 1)
            names = pa.array([name for name, _ in groups[lang]], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(a)), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values[a, b])],
                names=["lang", "a", "b", "value"])
    return run


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from others of its language.

    Part ``pair`` has a row for every other source of the language, ``value`` being the distance. Part ``term`` has
    the terms that the source uses more than the language as a whole, the ``top_terms`` with the greatest difference.
    Shares are taken over the terms that at least ``min_docs`` documents of the language hold; a language without
    any gives distances of 0. Missing texts, languages and sources count as empty ones, repeated rows as documents.

    The driver and each task hold one number per source, and a task one per pair of sources of a language.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = (rows.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
             .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                                          F.collect_list(F.struct("source", "count")).alias("cells"))
             .where(F.col("docs") >= min_docs).drop("docs").checkpoint())
    cells = terms.select("lang", "term", "total", F.inline("cells"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    groups = (rows.select("lang", "source").distinct()
              .join(cells.groupBy("lang", "source").agg(F.sum("count").alias("own_total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0).checkpoint())

    of_lang: dict[str, list[tuple[str, int]]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "source").toLocalIterator():
        of_lang.setdefault(row.lang, []).append((row.source, row.own_total + SMOOTHING * row.terms))
    found = (terms.repartitionByRange("lang", "total", "term").select("lang", "cells")
             .mapInArrow(_compare_sources(of_lang), "lang string, a string, b string, value long"))
    both = found.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p")).select("lang", "p.*", "value")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item")
             .join(both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left").fillna(0))

    more = (cells.join(groups, ["lang", "source"])
            .withColumn("value", _share(F.col("count"), F.col("own_total"), F.col("terms"))
                        - _share(F.col("total"), F.col("lang_total"), F.col("terms")))
            .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(more.withColumn("rank", rank).where(F.col("rank") <= top_terms)
                         .withColumn("part", F.lit("term")).select(columns)))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Word differences between the sources of a folder's ``documents`` table."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
w AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
k AS (SELECT lang, term, count(*)::HUGEINT AS total FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS terms, sum(total) AS n FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS own FROM w GROUP BY ALL),
t AS (
  SELECT g.lang, g.source, k.term, coalesce(c.own, 0)::HUGEINT AS own,
         1 + 1000000000 * (k.total + 5) // (v.n + 5 * v.terms) AS q
  FROM g JOIN k USING (lang) JOIN v USING (lang) LEFT JOIN c USING (lang, source, term)),
s AS (
  SELECT lang, source, term, own, q, 1 + 1000000000 * (own + 5)
         // (sum(own) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
  FROM t),
f AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
  FROM g JOIN g h ON g.lang = h.lang AND g.source <> h.source
  LEFT JOIN s a ON a.lang = g.lang AND a.source = g.source
  LEFT JOIN s b ON b.lang = h.lang AND b.source = h.source AND b.term = a.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM s WHERE own > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50
"""
