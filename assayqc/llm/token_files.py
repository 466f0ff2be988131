"""Token-id files with keyed access through a minimal perfect hash index.

Files of a store:

* ``ids-*.bin``: ids of consecutive rows in key order, nothing else, as little-endian unsigned integers of 2 bytes
  (vocabularies below 65,536) or 4 bytes;
* ``index-*.npz``: for one share of the keys, a minimal perfect hash function and, at the slot it gives a key, the
  key's fingerprint, file number, first id and number of ids.

The hash function has levels of bits. A key belongs to the first level in which no other key left over has its
position, and its slot is the number of set bits before it. A look-up takes a few bit tests and one comparison,
however many keys there are.
"""

from __future__ import annotations

import functools
import io
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from assayqc.llm.files import new_file, open_file
from assayqc.llm.texts import BATCH_ROWS, blanks_apart, chunks
from assayqc.session import fresh_work_dir
from assayqc.sources.tables import table_path

# Keys per index file: some 6 MB, built and loaded by one task.
INDEX_KEYS = 250_000

# Words, and pieces of words, whose ids a worker process remembers, some 100 MB each, and the length up to which it does.
MAX_KNOWN = 500_000
LONGEST_KNOWN = 40

# The split pattern of byte-level vocabularies, and the characters on whose classes all versions of Unicode agree.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LATIN = re.compile("[\t\n\r -~\u00a1-\u00ff]*")

# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, others as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_BLANK = chr(_BYTE_SYMBOLS[ord(" ")])


class PerfectHash:
    """Maps n distinct 64-bit key hashes to 0 .. n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.concatenate([[0], np.cumsum(np.concatenate(levels))]) if levels else np.zeros(1, np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = cls._place(keys, len(levels), size := 2 * len(keys))
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
            if len(levels) > 200:
                raise ValueError("keys are not distinct")
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some, but not all, keys that were not there when it was built."""
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for i, bits in enumerate(self.levels):
            at = self._place(keys[left], i, len(bits))
            hit = bits[at]
            found[left[hit]] = self.ranks[base + at[hit]]
            left, base = left[~hit], base + len(bits)
        return found


class _Known(dict):
    """Ids of short strings, encoded when first asked for, each with ``before`` in front of it."""

    def __init__(self, encode: Callable[[str], bytes], before: str = ""):
        self.encode, self.before = encode, before

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(self.before + text)
        if len(text) <= LONGEST_KNOWN:
            self[text] = ids
        return ids


class IdEncoder:
    """Encodes texts with the tokenizers library; repeated words are looked up.

    Byte-level vocabularies never merge across a blank before a word. A new word of Latin letters and ASCII signs is
    split by the vocabulary's pattern here and its pieces go straight to the merges, which saves the library most of
    its work on a text. All else, and every text under another kind of vocabulary, takes the library's whole way.
    """

    def __init__(self, vocabulary: str, dtype: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        split = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
                        and self.tokenizer.normalizer is None)
        self.merge = self.tokenizer.model.tokenize
        self.codes = [i.to_bytes(np.dtype(dtype).itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.after_blank, self.alone, self.pieces = _Known(self._ids, " "), _Known(self._ids), _Known(self._piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._whole(t) for t in texts]
        for known in (self.after_blank, self.alone, self.pieces):
            if len(known) > MAX_KNOWN:
                known.clear()
        return [self._text(t) for t in texts]

    def _text(self, text: str) -> bytes:
        if blanks_apart(text):
            first, *rest = text.split(" ")
            return self.alone[first] + b"".join(map(self.after_blank.__getitem__, rest))
        return b"".join(map(self.alone.__getitem__, chunks(text)))

    def _ids(self, text: str) -> bytes:
        if _LATIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))
        return self._whole(text)

    def _piece(self, text: str) -> bytes:
        plain = text.isascii() and text.isprintable()
        symbols = text.replace(" ", _BLANK) if plain else text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return b"".join([self.codes[token.id] for token in self.merge(symbols)])

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.codes.__getitem__, self.tokenizer.encode(text, add_special_tokens=False).ids))


@functools.cache
def _encoder(vocabulary: str, dtype: str) -> IdEncoder:
    """One encoder for each worker process, so that later tasks find known words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return IdEncoder(vocabulary, dtype)


@dataclass(frozen=True)
class TokenStore:
    """Where a written store lies: names only, one per file."""

    dtype: str
    files: tuple[tuple[str, int], ...]  # path of each id file and the ids of all files before it
    indexes: tuple[str, ...]            # path of each share's index, empty for a share without keys


def _share(shares: int):
    return F.pmod("hash", F.lit(shares)).cast("int").alias("share")


def _hashed(keys: DataFrame, key: str) -> DataFrame:
    """The key with two independent hashes: one finds its slot, the other is its fingerprint."""
    return keys.select(key, F.xxhash64(key).alias("hash"), F.xxhash64(F.lit("fingerprint"), key).alias("print"))


def write_token_ids(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                    end_id: int | None = 0) -> TokenStore:
    """Write the ids of every row, in key order, each row followed by ``end_id``, and index them by key.

    A missing text counts as empty. Of rows with equal keys all are written and the first is indexed; rows
    without a key are written first and not indexed.
    """
    spark = docs.sparkSession
    dtype = "<u2" if Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"
    ending = b"" if end_id is None else np.array([end_id], dtype).tobytes()
    width = np.dtype(dtype).itemsize

    def write(batches):
        encoder, at, number = _encoder(vocabulary, dtype), 0, TaskContext.get().partitionId()
        first = next(batches, None)
        if first is None:
            return
        with new_file(folder, f"ids-{number:06d}", ".bin") as (path, out):
            for batch in (b.slice(i, BATCH_ROWS) for part in (iter((first,)), batches) for b in part
                          for i in range(0, b.num_rows, BATCH_ROWS)):
                ids = [i + ending for i in encoder.encode([t or "" for t in batch.column(3).to_pylist()])]
                out.write(b"".join(ids))
                counts = np.array([len(i) // width for i in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), batch.column(2), pa.array(np.full(len(ids), number, np.int32)),
                     pa.array([path] * len(ids)), pa.array(at + np.cumsum(counts) - counts), pa.array(counts)],
                    names=["hash", "print", "part", "path", "first", "n"])
                at += int(counts.sum())

    hashed = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("hash"),
                         F.xxhash64(F.lit("fingerprint"), key).alias("print"), F.col(text).cast("string").alias("text"))
    rows = (hashed.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key")
            .withColumn("hash", F.when(F.col("key").isNotNull(), F.col("hash")))
            .mapInArrow(write, "hash long, print long, part int, path string, first long, n long").checkpoint())

    files, before = {}, 0
    for r in rows.groupBy("part", "path").agg(F.sum("n").alias("n")).orderBy("part").collect():
        files[r.part] = (r.path, before)
        before += r.n
    numbers = {file: i for i, file in enumerate(files)}
    shares = max(1, rows.count() // INDEX_KEYS)

    def index(batches):
        if not (kept := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(kept)
        for share in np.unique(table["share"].to_numpy()):
            own = {n: table[n].to_numpy()[table["share"].to_numpy() == share]
                   for n in ("hash", "print", "part", "first", "n")}
            keys = own.pop("hash").view(np.uint64)
            function = PerfectHash.build(keys)
            order = np.argsort(function.slots(keys))
            own["part"] = np.array([numbers[f] for f in own["part"].tolist()], np.int32)
            with new_file(folder, f"index-{share:06d}", ".npz") as (path, out):
                packed = io.BytesIO()
                np.savez(packed, sizes=[len(x) for x in function.levels], **{k: v[order] for k, v in own.items()},
                         bits=np.packbits(np.concatenate(function.levels)))
                out.write(packed.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([int(share)], pa.int32()), pa.array([path])],
                                             names=["share", "path"])

    entries = (rows.where("hash is not null").groupBy("hash")
               .agg(F.min(F.struct("part", "first", "n", "print")).alias("e"))
               .select("hash", "e.*", _share(shares)))
    paths = dict(entries.repartition(shares, "share").mapInArrow(index, "share int, path string").collect())
    return TokenStore(dtype, tuple(files.values()), tuple(paths.get(i, "") for i in range(shares)))


def _load_index(path: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    with open_file(path) as stored, np.load(io.BytesIO(stored.read())) as arrays:
        index = dict(arrays)
    bits = np.unpackbits(index.pop("bits"), count=int(index["sizes"].sum())).astype(bool)
    return PerfectHash(np.split(bits, np.cumsum(index.pop("sizes"))[:-1])), index


def locate(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, file, first, n) of the keys that the store holds, found through its index."""
    shares = len(store.indexes)
    kind = keys.schema[key].dataType.simpleString()

    def look_up(batches):
        loaded, index = None, None
        for batch in batches:
            part, hashes = batch.column(3).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for share in np.unique(part):
                if not store.indexes[share]:
                    continue
                if loaded != share:
                    index, loaded = _load_index(store.indexes[share]), share
                function, slots = index
                own = np.flatnonzero(part == share)
                at = function.slots(hashes[own])
                good = (at >= 0) & (slots["print"][at] == batch.column(2).to_numpy()[own])
                own, at = own[good], at[good]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), *[pa.array(slots[n][at]) for n in ("part", "first", "n")]],
                    names=["key", "part", "first", "n"])

    return (_hashed(keys.where(F.col(key).isNotNull()), key).select(F.col(key).alias("key"), "hash", "print", _share(shares))
            .repartition("share").sortWithinPartitions("share")
            .mapInArrow(look_up, f"key {kind}, part int, first long, n long").withColumnRenamed("key", key))


def read_token_ids(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of the keys that the store holds.

    ``start`` counts the ids of all rows before it; ``ids`` are little-endian unsigned 32-bit integers. Only the
    ranges of the wanted rows are read.
    """
    width = np.dtype(store.dtype).itemsize
    kind = keys.schema[key].dataType.simpleString()

    def read(batches):
        opened, stream = None, None
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            starts, ids = [], []
            for file, first, n in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                path, before = store.files[file]
                if opened != file:
                    if stream:
                        stream.close()
                    stream, opened = open_file(path), file
                stream.seek(first * width)
                ids.append(np.frombuffer(stream.read(n * width), store.dtype).astype("<u4").tobytes())
                starts.append(before + first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                                             names=["key", "start", "ids"])

    return (locate(store, keys, key).withColumnRenamed(key, "key")
            .repartitionByRange("part", "first").sortWithinPartitions("part", "first")
            .mapInArrow(read, f"key {kind}, start long, ids binary").withColumnRenamed("key", key))


def stored_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ``documents`` of a folder as token ids, read them back by key, and return place and checksum.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names. The store lies
    below the session's shared folder.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_token_ids(docs, fresh_work_dir(spark, "token-ids"), vocabulary)
    return read_token_ids(store, docs.select("doc_id")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
