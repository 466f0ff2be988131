"""Language of texts, word by word, by a linear-chain conditional random field.

A word's features are its affixes, its character trigrams and the word itself (the learned lexicon), hashed into one
table of weights per language; learned transitions say how languages follow each other. Forward-backward gives each
word's language probabilities, also in texts that switch language, and their mean over the words is the text's.

Everything is computed for about a million characters at once. Texts are cut into blocks whose transfer matrices are
chained, which gives exactly what one pass over them would. Only beyond a million characters does a text's chain of
languages begin anew; every word still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.quality import held_out
from assayqc.llm.texts import map_texts
from assayqc.sources.tables import table_path

UNKNOWN = "und"
HASH_BITS = 16
BLOCK = 32

# Bound of the learning sample: texts of each language, and characters taken from one text.
SAMPLE_TEXTS = 150
SAMPLE_CHARS = 10_000
SEGMENT = 20  # words of one text that stand together in a learning sequence
SEQUENCE = 8 * SEGMENT

# Characters labelled at a time, which bounds memory whatever the length of a text.
PIECE = 1 << 20

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _hashed(parts: list[np.ndarray], kind: int) -> np.ndarray:
    x = np.full(parts[0].shape, kind + 1, np.uint32)
    for p in parts:
        x = (x ^ p) * np.uint32(0x01000193)
        x ^= x >> np.uint32(15)
    return (x & np.uint32((1 << HASH_BITS) - 1)).astype(np.int32)


def pieces(texts: list[str], size: int) -> Iterator[list[tuple[int, str]]]:
    """Lists of (number of the text, text), each of ``size`` characters at most; only longer texts are cut, at blanks."""
    group, held = [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > size:
                end = text.rfind(" ", start + size // 2, start + size) + 1 or start + size
            if held + end - start > size:
                yield group
                group, held = [], 0
            group.append((number, text[start:end]))
            held += end - start
            start = end
    if group:
        yield group


@dataclass
class Words:
    """Words of several texts: hashed features of each, all their trigrams, and where words and texts begin."""

    features: np.ndarray  # (words, features)
    trigrams: np.ndarray
    first: np.ndarray     # each word's first trigram
    starts: np.ndarray    # each text's first word, and the end

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        packed = [b" " + t.lower().encode("utf-8", "replace").translate(_SEPARATORS) for t in texts]
        data = np.frombuffer(b"".join(packed) + b" ", np.uint8)
        inside = data != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begin, end = edges[::2], edges[1::2]
        size = end - begin
        code, at = data.astype(np.uint32), np.flatnonzero(inside)
        trigrams = _hashed([code[at - 1], code[at], code[at + 1]], 0)
        first = np.cumsum(size) - size
        features = []
        for n in range(1, 5):  # beginnings and ends; a shorter word gives fewer letters
            near = [np.minimum(np.arange(n)[:, None], size - 1)] * 2
            features += [_hashed(list(code[begin + near[0]]), n), _hashed(list(code[end - 1 - near[1]]), 10 + n)]
        whole = np.add.reduceat((trigrams * np.int64(2654435761)) >> 7, first) if len(first) else first
        features.append(_hashed([whole.astype(np.uint32), size.astype(np.uint32)], 20))
        offsets = np.cumsum([0, *map(len, packed)])
        return cls(np.stack(features, 1), trigrams, first, np.searchsorted(begin, offsets))

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Score of each word for each language."""
        if not len(self.first):
            return np.zeros((0, weights.shape[1]))
        share = np.diff(np.append(self.first, len(self.trigrams)))[:, None]
        return weights[self.features].sum(axis=1) + np.add.reduceat(weights[self.trigrams], self.first) / share


def _scaled(x: np.ndarray, axis=-1) -> np.ndarray:
    return x / x.sum(axis=axis, keepdims=True)


def _forward_backward(e: np.ndarray, p: np.ndarray, before: np.ndarray, after: np.ndarray, live: np.ndarray):
    """Forward messages and label probabilities of sequences of one length, (length, sequences, languages).

    ``e`` and ``p`` are emissions and transitions out of the logarithm, ``before`` and ``after`` the messages that
    enter at both ends; places where ``live`` is false are passed over.
    """
    ahead, back, a, b = np.empty_like(e), np.empty_like(e), before, after
    for t in range(len(e)):
        ahead[t] = a = np.where(live[t][:, None], _scaled((a @ p) * e[t]), a)
    for t in reversed(range(len(e))):
        back[t] = b
        b = np.where(live[t][:, None], _scaled((e[t] * b) @ p.T), b)
    return ahead, back, _scaled(ahead * back)


@dataclass
class LanguageField:
    """The trained field: weight of each hashed feature and of each transition, per language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: list[tuple[str, str]], rounds: int = 25, rate: float = 0.3) -> LanguageField:
        """From (text, language) rows; pieces of different texts are joined, so that languages change in between."""
        languages = sorted({language for _, language in texts})
        k = len(languages)
        found = Words.of([t for t, _ in texts])
        gold = np.repeat([languages.index(x) for _, x in texts], np.diff(found.starts)).astype(int)
        n, whole = len(gold), len(gold) // SEGMENT * SEGMENT
        model = cls(languages, np.zeros((1 << HASH_BITS, k), np.float32), np.zeros((k, k)))
        if not n or k < 2:
            return model
        pieces = np.random.default_rng(0).permutation(np.arange(whole).reshape(-1, SEGMENT))
        # the last sequence is filled up with places that are not live
        order = np.concatenate([pieces.ravel(), np.arange(whole, n), np.zeros(-n % SEQUENCE, int)]).reshape(-1, SEQUENCE).T
        live = (np.arange(order.size) < n).reshape(-1, SEQUENCE).T
        truth, seen, moved = np.eye(k)[gold[order]] * live[:, :, None], np.full_like(model.weights, 1e-6), np.full((k, k), 1e-6)
        size = np.diff(np.append(found.first, len(found.trigrams)))
        ends = np.ones((order.shape[1], k))
        for _ in range(rounds):
            e = found.emissions(model.weights)[order]
            e, p = np.exp(e - e.max(axis=-1, keepdims=True)), np.exp(model.transitions)
            ahead, back, probability = _forward_backward(e, p, ends, ends, live)
            pairs = ahead[:-1, :, :, None] * p * (e[1:] * back[1:])[:, :, None, :]
            pairs *= live[1:, :, None, None] / pairs.sum(axis=(-1, -2), keepdims=True)
            slope = np.einsum("tsi,tsj->ij", truth[:-1], truth[1:]) - pairs.sum(axis=(0, 1))
            missed = np.zeros((len(gold), k))
            missed[order[live]] = (truth - probability)[live]
            step = np.stack([np.bincount(found.features.ravel(), np.repeat(missed[:, i], found.features.shape[1]),
                                         1 << HASH_BITS)
                             + np.bincount(found.trigrams, np.repeat(missed[:, i] / size, size), 1 << HASH_BITS)
                             for i in range(k)], 1) - 1e-3 * model.weights
            seen += step ** 2
            moved += slope ** 2
            model.weights += (rate * step / np.sqrt(seen)).astype(np.float32)
            model.transitions += rate * slope / np.sqrt(moved)
        return model

    def label(self, found: Words) -> np.ndarray:
        """Language probabilities of every word, by forward-backward over each whole text."""
        k, starts = len(self.languages), found.starts
        e = found.emissions(self.weights)
        if not len(e):
            return e
        e, p = np.exp(e - e.max(axis=1, keepdims=True)), np.exp(self.transitions)
        blocks = -(-np.diff(starts) // BLOCK)
        number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        place = np.repeat(starts[:-1], blocks) + number * BLOCK + np.arange(BLOCK)[:, None]
        live = place < np.repeat(starts[1:], blocks)
        e = e[np.where(live, place, 0)]
        passed = np.broadcast_to(np.eye(k), (len(number), k, k))
        for t in range(BLOCK):
            passed = np.where(live[t][:, None, None], _scaled((passed @ p) * e[t][:, None, :], (1, 2)), passed)
        before, after = np.ones((len(number), k)), np.ones((len(number), k))
        turns = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])
        for own in turns[1:]:
            before[own] = _scaled(np.einsum("bi,bij->bj", before[own - 1], passed[own - 1]))
        for own in turns[:0:-1]:
            after[own - 1] = _scaled(np.einsum("bij,bj->bi", passed[own], after[own]))
        out = np.empty((starts[-1], k))
        out[place[live]] = _forward_backward(e, p, before, after, live)[2][live]
        return out

    def predict(self, texts: list[str], piece: int = PIECE) -> list[tuple[str, float]]:
        """Language with the largest mean probability over a text's words, and that mean."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        for group in pieces(texts, piece):
            numbers, found = [i for i, _ in group], Words.of([part for _, part in group])
            sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.label(found), axis=0)])
            np.add.at(total, numbers, np.diff(sums[found.starts], axis=0))
            np.add.at(n, numbers, np.diff(found.starts)[:, None])
        return [(self.languages[m.argmax()], float(min(1, max(0, m.max())))) if any(map(str.isalpha, t))
                else (UNKNOWN, 0.0) for t, m in zip(texts, total / np.maximum(1, n), strict=True)]


def _sample(docs: DataFrame, key: str, text: str, lang: str) -> list[tuple[str, str]]:
    """About SAMPLE_TEXTS texts of each language, chosen by the hash of their keys; of long ones the middle."""
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return []
    most = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))])
    chosen = F.pmod(F.xxhash64(key), F.lit(1 << 20)) < most[F.col(lang)] * (1 << 20)
    before = F.greatest(F.lit(0), F.length(text) - SAMPLE_CHARS)
    piece = F.substring(text, (before / 2).cast("int") + 1, F.lit(SAMPLE_CHARS))
    return sorted(map(tuple, rows.where(chosen).select(piece, lang).collect()))


def identify_languages(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """(key, lang_pred, score) of every row of ``docs``, learned from a bounded sample of ``labelled``.

    ``und`` with score 0 for missing texts, texts without a letter, and all texts if no language could be learned.
    """
    examples = [x for x in _sample(labelled, key, text, lang) if any(map(str.isalpha, x[0]))]
    field = LanguageField.fit(examples) if examples else None

    def columns():
        def convert(texts):
            if not field:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            return list(zip(*field.predict([t.decode("utf-8", "replace") if t else "" for t in texts]), strict=True))

        return convert

    return map_texts(docs, key, text, "lang_pred string, score double", columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those that are not held out."""
    docs, apart = spark.read.parquet(table_path(folder, "documents")), held_out(parts=3, part=1)
    found = identify_languages(docs, docs.where(~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
