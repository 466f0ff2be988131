"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each class, good and poor, is a normal distribution of the transformed statistics. Class covariances are shrunk
towards the pooled one and a small multiple of the identity. The score is the probability of "good" from the
difference of the two log densities, which come from the cached Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.texts import map_texts
from assayqc.session import checkpoint_root
from assayqc.sources.tables import table_path

ACCEPT = 0.3

_CLASSES = np.zeros((256, 6))
for _byte in range(256):
    _char = chr(_byte)
    _CLASSES[_byte] = (_byte < 128 and _char.isupper(), _byte < 128 and _char.isdigit(), _char in " \t\r\n\v\f",
                       _char in ".,;:'\"?-()", _byte < 128 and _char.isprintable() and not _char.isalnum()
                       and _char not in " .,;:'\"?-()", _byte >= 128)

STATISTICS = ("upper", "digits", "blanks", "punctuation", "signs", "beyond_ascii", "different_words", "word_repeats",
              "word_length", "line_repeats", "long_words", "length")


def statistics(text: bytes | None) -> list[float]:
    """The statistics of one text, in the order of STATISTICS; a missing text counts as empty.

    Shares go through a logarithm, as most of them are close to nothing in good texts.
    """
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n, size = max(1, len(words)), max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / size
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    long_words = sum(1 for w in words if len(w) > 25) / n
    line_repeats = 1 - len(set(lines)) / max(1, len(lines))
    # different words fall with the length of any text, so their number is compared on a logarithmic scale
    different = np.log1p(len(set(words))) / np.log1p(n)
    return [*np.log(0.01 + shares), different, np.log(0.01 + repeats), np.log((size - n + 1) / n),
            np.log(0.01 + line_repeats), np.log(0.01 + long_words), np.log1p(len(words))]


@dataclass
class QuadraticModel:
    """Means, Cholesky factors and log weights of the poor and the good class."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.2,
            ridge: float = 0.01) -> QuadraticModel:
        """From each class's number of rows, sums and sums of products."""
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), own, 1)
        shrunk = (1 - shrinkage) * own + shrinkage * pooled + ridge * np.eye(means.shape[1])
        return cls(means, np.linalg.cholesky(shrunk), np.log(counts / counts.sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        density = []
        for mean, factor, weight in zip(self.means, self.factors, self.weights, strict=True):
            scaled = np.linalg.solve(factor, (rows - mean).T)
            density.append(weight - np.log(np.diag(factor)).sum() - (scaled ** 2).sum(axis=0) / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _fit(measured: DataFrame, labels: DataFrame, key: str, label: str) -> QuadraticModel | float:
    """A model over all labelled rows; with fewer than two rows of a class, the share of good ones instead."""
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("of"), F.col(label).cast("int").alias("good"))
    rows = {r.good: r for r in measured.join(known, F.col(key) == F.col("of")).groupBy("good").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()}
    counts = np.array([rows[k].n if k in rows else 0 for k in (0, 1)], float)
    if counts.min() < 2:
        return counts[1] / counts.sum() if counts.sum() else 0.5
    products = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), v in zip(pairs, rows[k].products, strict=True):
            products[k, i, j] = products[k, j, i] = v
    return QuadraticModel.fit(counts, np.array([rows[k].sums for k in (0, 1)]), products)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """(key, score) of every row, 0 to 1, higher for better texts; missing and empty texts too.

    Learns from all rows with a label 0 or 1 for which ``learn``, a condition on the key, holds.
    """
    checkpoint_root(docs.sparkSession)
    measured = map_texts(docs, key, text, "statistics array<double>",
                         lambda: lambda texts: [[statistics(t) for t in texts]]).checkpoint()
    model = _fit(measured if learn is None else measured.where(learn), labels, key, label)
    if isinstance(model, float):
        return measured.select(key, F.lit(float(model)).alias("score"))

    @F.pandas_udf("double")
    def score(rows):
        import pandas as pd
        return pd.Series(model.score(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

    return measured.select(key, score("statistics").alias("score"))


def held_out(key: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a row is kept from learning, by the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    return score_quality(docs, labels, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
