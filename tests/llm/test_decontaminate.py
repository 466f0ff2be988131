"""The window search against a comparison at every word."""

import random
import re

from assayqc.llm import decontaminate


def slow_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(
        bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))))


def slow_contamination(text, items, window=10):
    found, hit, owners = slow_words(text), set(), set()
    for item, item_text in items:
        passage = slow_words(item_text)
        n = min(window, len(passage))
        windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
        for i in range(len(found) - n + 1) if n else ():
            if tuple(found[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                owners |= {str(item)} - {"None"}
    return len(found), len(hit), sorted(owners)


# made-up texts of few different words, so that windows overlap and repeat; some items are short, missing or equal
def test_matches_the_definition(spark, monkeypatch):
    rng = random.Random(2)
    draw = lambda n, of: " ".join(rng.choice(of) for _ in range(n))
    items = [(i, draw(rng.choice([1, 2, 3, 9, 10, 11, 40]), ["Aé", "b", "c3", "d"] if i % 2 else ["x", "Y", "z"]))
             for i in range(12)]
    items = [(i, t) for i, t in items if len(slow_words(t)) != 1] + [(50, "lonely"), (51, None), (52, ""), (7, "q r s"), (None, "no id here")]
    texts = [None, "", "?!", "lonely", "There is no ID here.", *(draw(rng.randrange(1, 200), ["aé", "B", "c3", "d", "x", "y", "z"]) for _ in range(20)),
             *(draw(5, ["b", "x"]) + ", " + t.upper() + "; " + draw(5, ["b"]) for _, t in items if t), "word " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: slow_contamination(t, items) for i, t in enumerate(texts)}
    for size in (decontaminate.WORDS_PER_PASS, 30):
        monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", size)
        got = decontaminate.find_contamination(docs, bench).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_contamination(docs, bench).collect()] == [(1, 2, 0, [])]
    assert not decontaminate.find_contamination(docs.limit(0), bench).collect()


# made-up passages
def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "two three"), ("", "five")], "item_id string, text string")
    got = decontaminate.find_contamination(docs, bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 4, 2, []), (2, 2, 1, [""])]


# made-up items of three words each
def test_tasks_write_the_items_and_small_files_share_a_pass(spark, monkeypatch):
    bench = spark.range(40).selectExpr("id item_id", "concat('a b', id) || ' c' text").repartition(8)
    monkeypatch.setattr(type(bench), "toLocalIterator", None)
    assert [len(p) for p in decontaminate._write_passes(bench, "item_id", "text")] == [8]
    monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", 30)
    passes = decontaminate._write_passes(bench, "item_id", "text")
    assert 4 <= len(passes) <= 8
    assert sum(len(t[3]) for p in passes for t in decontaminate._load(p, 10).tables) == 40
