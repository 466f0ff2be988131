"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

A fingerprint has 64 bits: bit i is set when more than half of the document's word shingles have it set in their
XXH64. Two fingerprints at most d bits apart are linked. The search cuts the fingerprint into a ring of 2d + 1
segments. If two fingerprints differ in at most d bits, some segment starts a chain whose first l segments differ
in at most l*d/(2d+1) bits, for every l. For l = 2 that is less than one bit, so both segments are equal: they are
the join key. The longer chains prune most other candidates before the full distance is checked.

Equal fingerprints are joined once, so copies cost nothing, and a fingerprint has only a bounded number of
others within d bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.components import connected_components
from assayqc.llm.texts import map_texts
from assayqc.session import checkpoint_root
from assayqc.sources.tables import table_path

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; no words give 0.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. Fewer words than a shingle needs count
    as one shingle.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    if len(found) <= shingle_words:
        parts = [b" ".join(found)]
    else:
        parts = map(b" ".join, zip(*(found[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, SEED) for p in parts], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += part.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, simhash) of every row."""
    return map_texts(docs, key, text, "simhash long",
                     lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _ones(x: Column, low: int, high: int) -> Column:
    """Set bits of x among the positions low to high - 1."""
    mask = ((1 << high) - (1 << low))
    return F.bit_count(x.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)))


def links(hashes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of the ``id`` of distinct ``simhash`` values that differ in at most ``max_bits`` bits."""
    ring = 2 * max_bits + 1
    cuts = [BITS * i // ring for i in range(ring + 1)]
    turned = []
    for i in range(ring):
        # the ring turned so that segment i comes first
        at = cuts[i]
        widths = [cuts[(i + j) % ring + 1] - cuts[(i + j) % ring] for j in range(ring)]
        value = F.col("simhash") if not at else F.shiftrightunsigned("simhash", at).bitwiseOR(
            F.shiftleft("simhash", BITS - at))
        equal = widths[0] + widths[1] if ring > 1 else BITS
        turned.append(F.struct(F.lit(i).alias("start"), value.alias("bits"),
                               value.bitwiseAND(F.lit((1 << equal) - 1)).alias("equal") if equal < BITS
                               else value.alias("equal")))
    keyed = hashes.select("id", F.explode(F.array(*turned)).alias("k")).select("id", "k.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    # chains are at least as wide as their shortest segments allow, whichever segment starts them
    near = F.col("a.id") < F.col("b.id")
    for length in range(3, ring):
        least = min(sum(cuts[(i + j) % ring + 1] - cuts[(i + j) % ring] for j in range(length)) for i in range(ring))
        near &= _ones(differ, 0, least) <= length * max_bits // ring
    near &= F.bit_count(differ) <= max_bits
    return (a.join(b, (F.col("a.start") == F.col("b.start")) & (F.col("a.equal") == F.col("b.equal")) & near)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) of every row.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest key reachable over links, the
    row's own included. Missing, empty and blank texts share fingerprint zero. Integer keys; repeated rows stay.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min(key).alias("id")).checkpoint()
    groups = connected_components(links(distinct, max_bits), "a", "b")
    found = (distinct.join(groups, F.expr("~id = ~node"), "left")
             .select(F.expr("~simhash").alias("of"), F.coalesce("component", "id").alias("component_id")))
    return (marked.join(found, F.expr("~simhash") == F.col("of"), "left")
            .select(key, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document of a folder's ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
