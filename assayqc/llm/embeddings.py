"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors are brought to length one, projected on random normal directions and cut into steps; several such numbers
together name a vector's bucket in one table. Close vectors share a bucket in at least one of the tables with high
probability. Within a bucket every pair is compared by its cosine in double precision, in blocks, and only sums
leave the task: how many vectors each is linked with, and one link to the smallest of its group there.

The more vectors there are, the more numbers name a bucket, so that unrelated vectors in it stay as few; close ones
then meet in it less often, which more tables make up for. A vector is compared with some n^0.27 unrelated ones.

Equal vectors are compared once and carry their number. A bucket beyond BLOCK_ROWS is cut into parts, and each pair
of parts is a task of its own, so no bucket is too large and none loses a pair.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.components import connected_components
from assayqc.session import checkpoint_root
from assayqc.sources.tables import table_path

STEP = 2.0

# Share of the directions on which two vectors fall into the same step: at cosine 0.9, and for unrelated ones.
CLOSE, UNRELATED = 0.8216, 0.4861

# Chance that a pair at cosine 0.9 meets in one of the tables (closer pairs: sooner), and about how many unrelated
# vectors a bucket may hold.
RECALL = 0.97
STRANGERS = 60
BLOCK_ROWS = 2_000

# Projections computed at a time: 16 MB of numbers.
BLOCK_STEPS = 2_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Length one, in double precision; the largest component first becomes 1, so that squares stay finite."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table_plan(vectors: int) -> tuple[int, int]:
    """(projections of a bucket, tables) for so many different vectors."""
    projections = max(8, math.ceil(math.log(max(1, vectors / STRANGERS)) / -math.log(UNRELATED)))
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - CLOSE ** projections))


@lru_cache(maxsize=4)  # buckets come in the order of their tables
def _directions(size: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and starts of all projections; the first tables are the same however many there are."""
    directions = np.random.default_rng([size, 0]).normal(size=(tables * projections, size))
    return directions.T, np.random.default_rng([size, 1]).uniform(0, STEP, tables * projections)


def bucket_codes(unit: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """One 32-bit bucket name per vector and table."""
    directions, start = _directions(unit.shape[1], projections, tables)
    code = np.full((len(unit), tables), unit.shape[1], np.int64)
    rows = max(1, BLOCK_STEPS // len(start))
    for at in range(0, len(unit), rows):
        steps = np.floor((unit[at:at + rows] @ directions + start) / STEP).astype(np.int64)
        for step in np.moveaxis(steps.reshape(-1, tables, projections), 2, 0):
            code[at:at + rows] = (code[at:at + rows] * 1_000_003 + step) & 0xFFFFFFFF
    return code.astype(np.uint32).view(np.int32)


def _rows(column: pa.Array) -> np.ndarray:
    """A list column whose lists all have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _hasher(projections: int, tables: int):
    def run(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)], np.int64)
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                codes = bucket_codes(_unit(_rows(own.column(1))), projections, tables)
                ends = np.arange(0, codes.size + 1, tables, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([own.column(0), pa.ListArray.from_arrays(ends, codes.ravel())],
                                                 names=["id", "codes"])

    return run


def compare(ids: np.ndarray, unit: np.ndarray, copies: np.ndarray, projections: int, table: int, part: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of a bucket and the smallest id of its group there.

    With two parts only pairs across them count; pairs that an earlier table brought together count there.
    """
    a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
    if part.min() != part.max():
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    if table and len(a):
        linked, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        first, second = place[:len(a)], place[len(a):]
        new = np.ones(len(a), bool)
        for codes in bucket_codes(unit[linked], projections, table).T:
            new &= codes[first] != codes[second]
        a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
    return links.astype(np.int64), low


def _buckets(batches):
    """Tables of whole buckets, from batches sorted by bucket."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = np.stack([table[n].to_numpy() for n in ("at", "code", "i", "j")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _bucket_links(classes: DataFrame, least: float) -> DataFrame:
    """(id, links, low) for each vector and bucket in which it has links.

    Only ids and bucket names are grouped; vectors join them once it is known which buckets they share with others.
    The join with the sizes is on inverted names, so that adaptive execution can split a bucket with very many rows.
    """
    projections, tables = table_plan(classes.count())
    hashed = classes.select("id", "vector").mapInArrow(_hasher(projections, tables), "id long, codes array<int>").checkpoint()
    keyed = hashed.select("id", F.posexplode("codes").alias("at", "code"))
    sizes = (keyed.groupBy("at", "code").count().where("count > 1")
             .select(F.expr("~at").alias("other_at"), F.expr("~code").alias("other_code"),
                     F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts")))
    shared = (keyed.join(sizes, F.expr("~at = other_at and ~code = other_code"))
              .groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("at", "code", "parts")).alias("buckets")))
    dealt = (classes.join(shared, F.col("id") == F.col("of")).select("id", "vector", "copies", F.explode("buckets").alias("in"))
             .select("id", "vector", "copies", "in.*")
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "vector", "copies", "at", "code", "part", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))

    def run(batches):
        for bucket in _buckets(b for b in batches if b.num_rows):
            bucket = bucket.combine_chunks()
            ids = bucket["id"].to_numpy()
            sizes = np.array([len(v) for v in bucket["vector"]], np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                links, low = compare(ids[own], _unit(_rows(bucket["vector"].take(pa.array(own)).combine_chunks())),
                                     bucket["copies"].to_numpy()[own], projections, bucket["at"][0].as_py(),
                                     bucket["part"].to_numpy()[own], least)
                linked = links > 0
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids[own], links, low)],
                                                     names=["id", "links", "low"])

    keys = ["at", "code", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id long, links long, low long")


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           least: float = 0.9) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Rows whose cosine is at least ``least`` are linked. Vectors that are missing, empty, zero or hold a missing or
    non-finite component have no links; nor have vectors of different lengths. Integer keys.
    """
    checkpoint_root(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    source = rows.select(F.col(key).alias("key"), F.when(valid, F.col(vector)).alias("vector"))
    classes = (source.where("vector is not null").groupBy("vector")
               .agg(F.min("key").alias("id"), F.count("*").alias("copies")).select("id", "vector", "copies").checkpoint())
    found = _bucket_links(classes, least).checkpoint()
    groups = connected_components(found, "id", "low")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(totals, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (source.join(known, F.col("vector") == F.col("same"), "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each vector of a folder's ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")))
