"""Short forms against a search by regular expression, and whole notices."""

import random

from assayqc.llm.licences import NOTICES, SHORT_FORMS, RareWordIndex, licensed_documents, scan_licences
from assayqc.llm.texts import words


# made-up texts around licence phrases, cut, repeated and in odd spelling
def test_short_forms_match_a_search_at_every_word(spark):
    rng = random.Random(4)
    bits = ["Under THE", "mit", "license", "Apache License, Version 2.0", "cc-by-nc", "cc by", "nc", "mit mit", "é",
            "under the MIT License.", "version 2"]
    texts = [None, "", "...", *(" ".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(60)), "mit " * 90_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for row in scan_licences(docs).collect():
        found = words((texts[row.doc_id] or "").encode())
        hits = [(i, label) for label, phrase in SHORT_FORMS for i in range(len(found))
                if found[i:i + len(phrase.split())] == phrase.encode().split()]
        places = [i for i, _ in hits]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(found), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in hits})))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and (row.score > 0) == bool(row.labels)


def _plain(notice):
    return notice.replace("[", "").replace("]", "")


def test_whole_notices(spark):
    texts = ["Intro. " + _plain(text) + " end" for _, text in NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert all(label in got[i].labels.split(",") and got[i].score == 1 for i, (label, _) in enumerate(NOTICES))
    assert not scan_licences(docs.limit(0)).collect()


# made-up edits of the notices: a word in fifteen outside the key phrases is dropped, changed or followed by another
def test_edited_notices_are_found_and_broken_key_phrases_are_not():
    rng, index = random.Random(5), RareWordIndex()
    for label, notice in NOTICES:
        for _ in range(20):
            parts = [p.split() for p in notice.replace("]", "[").split("[")]
            for part in parts[::2]:
                for i in rng.sample(range(len(part)), len(part) // 15):
                    part[i] = rng.choice(["", "altered", part[i] + " added"])
            text = "before it " * rng.randrange(30) + " ".join(w for part in parts for w in part) + " after it" * 9
            assert label in {t.label for t, _, _ in index.scan(words(text.encode()))}, text
            parts[1][0] = "broken"
            text = " ".join(w for part in parts for w in part)
            assert label not in {t.label for t, _, _ in index.scan(words(text.encode())) if t.slack}, text


def test_single_sentences_about_rights_are_no_licence():
    text = b"Copyright 2020. All rights reserved. The software is free of charge and published as is."
    assert not RareWordIndex().scan(words(text))


def test_registered_columns(spark, scratch):
    rows = [(1, "It is under the MIT License. cc-by-nc"), (2, None), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = sorted(map(tuple, licensed_documents(spark, scratch).collect()))
    assert got == [(1, 9, 2, 2, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0),
                   (2, 0, 0, None, None, "", "", 0.0)]
