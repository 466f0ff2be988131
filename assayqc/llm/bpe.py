"""Byte-level BPE as a transducer, and streaming decoding.

A token sequence is the BPE encoding of a word exactly when each two neighbours stay apart if encoded together. So
the encoder is a transducer over bytes: its state is the token before and the bytes of the one under way, and a new
token may start only where the one before is an allowed neighbour. Readings are followed one at a time, the longest
token first. As the bytes up to any place have one encoding only, no place is reached twice, and nothing has to be
kept of a reading that comes to an end.
"""

from __future__ import annotations

import base64
import codecs
import functools
import math
import os
import struct
from collections.abc import Iterable, Iterator
from os.path import join

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.texts import chunks, map_texts
from assayqc.sources.tables import table_path

# How the vocabulary splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that each worker process keeps; beyond them a table starts anew, which costs time but changes no result.
# Longer chunks seldom come again and are not kept.
MAX_PAIRS = 150_000
MAX_CHUNKS = 300_000
KEPT_LENGTH = 50


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes words, the pieces that the split pattern yields, into token ids."""

    def __init__(self, ranks: dict[bytes, int], max_pairs: int = MAX_PAIRS):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every beginning of a token, with the rank of those that are tokens themselves, else -1.
        self.beginnings = {token[:i]: -1 for token in ranks for i in range(1, len(token))} | ranks
        self.max_pairs = max_pairs
        self._spines: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one."""
        last = self.ranks[token]
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((rank, i) for i in range(len(parts) - 1)
                        if (rank := self.ranks.get(parts[i] + parts[i + 1], last)) < last)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _spine(self, rank: int, right: bool) -> list[tuple[bytes, float]]:
        """The pieces that lie at one end of a token while it is merged, and the rank that ends each."""
        if (rank, right) not in self._spines:
            piece, ends, found = self.tokens[rank], math.inf, []
            while True:
                found.append((piece, ends))
                if len(piece) == 1:
                    break
                ends = self.ranks[piece]
                piece = self._halves(piece)[right]
            self._spines[rank, right] = found[::-1]
        return self._spines[rank, right]

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged together."""
        if left < 0:
            return True
        if (known := self._apart.get((left, right))) is None:
            a, b = self._spine(left, True), self._spine(right, False)
            i = j = 0
            known = True
            while True:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                rank = self.ranks.get(x + y, math.inf)
                if rank < x_ends and rank <= y_ends and rank < math.inf:  # of equal merges the left one goes first
                    known = False
                    break
                if x_ends == y_ends == math.inf:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            if len(self._apart) >= self.max_pairs:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def _tokens_at(self, word: bytes, start: int) -> list[int]:
        """All tokens that start at a place of the word, the longest last."""
        found, beginning = [], self.beginnings.get
        for end in range(start + 1, len(word) + 1):
            if (rank := beginning(word[start:end])) is None:
                break
            if rank >= 0:
                found.append(rank)
        return found

    def encode(self, word: bytes) -> list[int]:
        out: list[int] = []
        at, before, untried = 0, -1, []
        while at < len(word):
            untried.append(self._tokens_at(word, at))
            # go back while no token that is left may follow the one before
            while not (choices := untried[-1]) or not self.apart(before, choices[-1]):
                if choices:
                    choices.pop()
                else:
                    untried.pop()
                    at -= len(self.tokens[out.pop()])
                    before = out[-1] if out else -1
            before = choices.pop()
            out.append(before)
            at += len(self.tokens[before])
        return out


class TextEncoder:
    """Splits texts by the pattern and encodes each piece; repeated chunks and words are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.words = regex.compile(pattern)
        self.transducer = MergeTransducer(ranks)
        self.known: dict[str, bytes] = {}

    def _keep(self, piece: str, ids: bytes) -> bytes:
        if len(piece) <= KEPT_LENGTH:
            if len(self.known) >= MAX_CHUNKS:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode())
        return self._keep(word, struct.pack(f"<{len(ids)}I", *ids))

    def _chunk(self, chunk: str) -> bytes:
        known = self.known.get
        return self._keep(chunk, b"".join([known(w) or self._word(w) for w in self.words.findall(chunk)]))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known = self.known.get
        return b"".join([known(c) or self._chunk(c) for c in chunks(text)])


@functools.cache
def text_encoder(ranks_file: str) -> TextEncoder:
    """One encoder for each worker process, so that later tasks find known states and chunks."""
    return TextEncoder(read_ranks(ranks_file))


class StreamingDecoder:
    """Turns ids into text as they come; bytes of an unfinished character wait for the next ids."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.state.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


def decode(tokens: dict[int, bytes], ids: bytes, step: int = 4096) -> Iterator[str]:
    """The text of ids, given as little-endian unsigned 32-bit integers, piece by piece."""
    stream, values = StreamingDecoder(tokens), np.frombuffer(ids, "<u4")
    for i in range(0, len(values), step):
        yield stream.feed(values[i:i + step].tolist())
    yield stream.feed((), final=True)


def encode_and_decode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every row: ids as little-endian unsigned 32-bit integers, and the text they decode to.

    A missing text counts as empty and has no ids. ``ranks_file`` must be readable on every executor.
    """
    def columns():
        encoder = text_encoder(ranks_file)

        def convert(texts):
            ids = [encoder.encode(t.decode("utf-8", "replace")) if t else b"" for t in texts]
            return [ids, ["".join(decode(encoder.transducer.tokens, i)) for i in ids]]

        return convert

    return map_texts(docs, key, text, "ids binary, decoded string", columns)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    return encode_and_decode(docs, join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
