"""From raw documents to token ids.

Each stage reads what the one before it wrote and returns the rows that go on, with the columns of ``documents``;
the last returns the encoded texts. Ids may be missing or repeated: rows are told apart by a 64-bit hash of ``doc_id``
and text, so only rows equal in both count as one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.bpe import encode_and_decode
from assayqc.llm.decontaminate import find_contamination
from assayqc.llm.quality import ACCEPT, held_out, score_quality
from assayqc.llm.simhash import near_duplicates
from assayqc.llm.suffixes import remove_repeats
from assayqc.session import fresh_work_dir
from assayqc.sources.tables import table_path

# Texts of fifty words have at least this many bytes, all but one in a hundred.
PASSAGE_BYTES = 240


def _marked(docs: DataFrame) -> DataFrame:
    return docs.withColumn("mark", F.xxhash64("doc_id", "text"))


def _only(marked: DataFrame, chosen: DataFrame) -> DataFrame:
    return marked.join(chosen.select(F.col("mark").alias("chosen")), F.col("mark") == F.col("chosen"), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones not held out."""
    marked = _marked(docs)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    scores = score_quality(marked, labels.join(marked.select("doc_id", "mark").distinct(), "doc_id"), key="mark")
    return _only(marked, scores.where(F.col("score") >= ACCEPT)).drop("mark")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, one without an id if none has any."""
    marked = _marked(docs)
    groups = near_duplicates(marked, "mark", shingle_words=3, max_bits=2).select("mark", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")).alias("first")
    chosen = groups.join(marked.select("doc_id", "mark").distinct(), "mark").groupBy("component_id").agg(first)
    return _only(marked, chosen.select("first.mark")).dropDuplicates(["mark"]).drop("mark")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once; a missing text becomes empty."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = remove_repeats(docs.select(F.struct(*others).alias("row"), "text"), "row", length=PASSAGE_BYTES).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string")))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark."""
    marked = _marked(docs)
    found = find_contamination(marked, spark.read.parquet(table_path(folder, "benchmark")), "mark")
    return _only(marked, found.where("n_hit = 0")).drop("mark")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(docs, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written below the shared folder and read again."""
    docs, work = spark.read.parquet(table_path(sf_dir, "documents")), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
