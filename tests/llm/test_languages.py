"""Held-out accuracy, forward-backward against all label sequences, and texts that switch language."""

import itertools
import resource

import numpy as np

from assayqc.llm.languages import SAMPLE_CHARS, LanguageField, Words, _sample, document_languages, identify_languages, pieces
from tests.conftest import folder


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(folder("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder("sf0.1")).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 3000 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_probabilities_match_all_label_sequences(monkeypatch):
    monkeypatch.setattr("assayqc.llm.languages.BLOCK", 2)
    rng = np.random.default_rng(1)
    field = LanguageField(["a", "b"], rng.normal(size=(1 << 16, 2)).astype(np.float32), rng.normal(size=(2, 2)))
    found = Words.of(["one two three four five", "", "six", "é, seven"])
    got, e = field.label(found), found.emissions(field.weights)
    for start, end in itertools.pairwise(found.starts):
        sums = np.zeros((end - start, 2))
        for labels in itertools.product((0, 1), repeat=int(end - start)) if end > start else ():
            score = sum(e[start + i, x] for i, x in enumerate(labels)) + np.log(np.exp(field.transitions)[:, labels[0]].sum())
            score += sum(field.transitions[x, y] for x, y in itertools.pairwise(labels))
            for i, x in enumerate(labels):
                sums[i, x] += np.exp(score)
        assert np.allclose(got[start:end], sums / sums.sum(axis=1, keepdims=True))


# made-up texts in two languages
def test_switched_and_odd_texts(spark):
    texts = {"en": "the plate was read with an error and the lamp is weak ", "de": "die Platte wurde nicht gelesen und der Fehler ist schwer "}
    rows = [(i, t * 5, k) for i in range(60) for k, t in texts.items()]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = LanguageField.fit([(t, k) for _, t, k in rows])
    both = field.label(Words.of([texts["en"] * 2 + texts["de"] * 2]))
    assert (both.argmax(axis=1) == [1] * 24 + [0] * 20).mean() > 0.9
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% …"), (4, texts["de"] * 20_000), (5, "weak lamp")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, labelled).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "de", 5: "en"}
    assert {r.lang_pred for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert not identify_languages(docs.limit(0), labelled).collect()


# made-up texts; one language has only texts longer than what is taken from one
def test_a_language_of_long_texts_is_learned(spark):
    texts = {"en": "the plate was read with an error and the lamp is weak ", "de": "die Platte wurde nicht gelesen und der Fehler ist schwer ",
             "fr": "la plaque n'est pas lue et la lampe est trop faible "}
    rows = [(i, t * (300 if k == "fr" else 5), k) for i in range(40) for k, t in texts.items()]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, labelled).orderBy("doc_id").collect()] == list(texts)
    assert max(len(t) for t, _ in _sample(labelled, "doc_id", "text", "lang")) == SAMPLE_CHARS


# made-up words: far fewer than a learning sequence, and a rare language whose words come last
def test_every_word_is_learned_from(spark):
    few = [("the plate was read", "en"), ("die Platte wurde gelesen", "de")]
    assert [x for x, _ in LanguageField.fit(few).predict([t for t, _ in few])] == ["en", "de"]
    rare = [*few * 40, ("плата не прочитана", "ru")]
    assert LanguageField.fit(rare).predict(["плата прочитана"])[0][0] == "ru"
    docs = spark.createDataFrame([(1, "12 %", "de"), (2, "lamp", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(docs, docs).collect()} == {"und"}


# made-up texts: one of 40 million characters, one without blanks, and many short ones
def test_long_texts_are_labelled_in_pieces():
    en, de = "the plate was read ", "die Platte wurde gelesen "
    texts = ["", en, de * 9, "x" * 500, en + de, de]
    groups = list(pieces(texts, 100))
    assert all(sum(len(t) for _, t in g) <= 100 for g in groups)
    assert ["".join(t for g in groups for i, t in g if i == n) for n in range(len(texts))] == texts
    field = LanguageField.fit([(en, "en"), (de, "de")])
    whole, cut = field.predict(texts), field.predict(texts, 60)
    assert [x for x, _ in whole] == [x for x, _ in cut]
    assert np.allclose([x for _, x in whole], [x for _, x in cut], atol=0.02)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert field.predict([de * 1_600_000])[0][0] == "de"
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000  # kilobytes
