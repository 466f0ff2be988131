"""Suffix arrays against sorting, removed bytes against a count of every 400-byte string."""

import random
from collections import Counter

import pytest

from assayqc.llm import suffixes
from assayqc.llm.suffixes import remove_repeats, suffix_array


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randrange(1, rng.choice([2, 3, 5, 30]) + 1) for _ in range(rng.randrange(40))]
        text = text[:rng.randrange(1, 5)] * rng.randrange(1, 9) if rng.random() < 0.3 else text
        text.append(0)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def slow_kept(texts, length):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(t, gone, strict=True) if not g), gone


# made-up texts: shared passages around the length limit, whole copies, periodic and odd ones
def sample_texts():
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdé ö\n", k=n)) for n in (290, 330, 350, 500, 1200)]
    texts = [None, "", "short", "short", "ab c" * 250, "é" * 700, "tail " + "é" * 300, base[4], base[4]]
    for _ in range(60):
        texts.append("".join(rng.choice(base)[rng.randrange(30):] + "".join(rng.choices("xyz", k=rng.randrange(20)))
                             for _ in range(rng.randrange(1, 4))))
    return texts


@pytest.mark.parametrize("length, most", [(400, suffixes.GROUP_CONTEXTS), (400, 2), (240, 1), (64, 3)])
def test_removed_bytes(spark, monkeypatch, length, most):
    monkeypatch.setattr(suffixes, "GROUP_CONTEXTS", most)
    texts = sample_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "y"), (7, texts[7], "z"), (None, texts[20], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    expected = Counter((r[0], len(k) + sum(g), k, sum(1 for part in bytes(g).split(b"\0") if part))
                       for r, (k, g) in zip(rows, slow_kept([(r[1] or "").encode() for r in rows], length), strict=True))
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in remove_repeats(docs, length=length).collect())
    assert got == expected


def test_empty_table(spark):
    assert not remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_documents_are_returned_without_their_repeats(spark, scratch):
    digits = "0123456789" * 40  # made-up texts that share these, a blank and the second byte of the character before
    rows = [(1, f"one é{digits} end"), (2, f"two ©{digits} END"), (3, "alone"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.text for r in suffixes.unrepeated_documents(spark, scratch).collect()}
    assert got == {1: "one \ufffdend", 2: "two \ufffdEND", 3: "alone", 4: ""}
