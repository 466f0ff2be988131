"""Licence notices in texts, by a positional index of rare words.

A notice is indexed under the rarest word of each of its stretches: the one with the highest inverse document frequency
over all notices. These words are looked up in a text. Where more than half of a notice's rare words stand at about the
right distances, its key phrases must stand there word by word. Around them, words may be added, dropped or changed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.texts import map_texts, words
from assayqc.sources.tables import table_path

# Label and phrase: the three short forms that texts use most.
SHORT_FORMS = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Label and notice as its licence words it; what stands between brackets are the key phrases.
NOTICES = (
    ("mit", """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be [included in all copies] or substantial portions
        of the Software."""),
    ("apache-2", """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("bsd", """[Redistribution and use in source and binary forms], with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    ("isc", """[Permission to use, copy, modify, and/or distribute this software] for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General
        Public License] as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the [GNU Lesser
        General Public License] as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("mpl-2", """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("cc-by", "This work is licensed under a [Creative Commons Attribution 4.0] International License."),
    ("cc-by-sa", "This work is licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License."),
    ("cc-by-nc", "This work is licensed under a [Creative Commons Attribution-NonCommercial 4.0] International License."),
    ("cc0", """To the extent possible under law, the author has [waived all copyright and related or neighboring rights]
        to this work."""),
    ("unlicense", """This is free and unencumbered software [released into the public domain]. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means."""),
)

STRETCH = 6  # words of a notice of which the rarest is indexed


@dataclass(frozen=True)
class Template:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]  # place in the template and words of each key phrase
    slack: int                           # words that may be added or dropped, 0 for a short form

    @classmethod
    def parse(cls, label: str, text: str, short: bool) -> Template:
        found, keys = [], []
        for i, part in enumerate(text.replace("]", "[").split("[")):
            own = words(part.encode())
            if short or i % 2:
                keys.append((len(found), own))
            found += own
        return cls(label, found, keys, 0 if short else 2 + len(found) // 10)

    def key_places(self, text: list[bytes], first: int, last: int) -> list[int] | None:
        """Where each key phrase stands if the template begins between two places, or None if one is missing."""
        places = []
        for at, phrase in self.keys:
            near = range(max(0, first + at - self.slack), last + at + self.slack + 1)
            place = next((i for i in near if text[i:i + len(phrase)] == phrase), None)
            if place is None:
                return None
            places.append(place)
        return places

    def agreement(self, text: list[bytes], start: int) -> float:
        """Share of the template's words that the text has about there."""
        there = Counter(text[max(0, start - self.slack):max(0, start + len(self.words) + self.slack)])
        return (Counter(self.words) & there).total() / len(self.words)


class RareWordIndex:
    """The rarest word of each stretch of every template, with its place."""

    def __init__(self, short_forms=SHORT_FORMS, notices=NOTICES):
        self.templates = [Template.parse(*t, True) for t in short_forms] + [Template.parse(*t, False) for t in notices]
        seen = Counter(w for t in self.templates for w in set(t.words))
        self.weight = {w: math.log(len(self.templates) / n) for w, n in seen.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, template in enumerate(self.templates):
            size = len(template.words)
            rare = {max(range(i, min(i + STRETCH, size)), key=lambda j: self.weight[template.words[j]])
                    for i in range(0, size, STRETCH)}
            for i in rare:
                self.postings[template.words[i]].append((number, i))
            self.needed.append(len(rare) // 2 + 1)

    def scan(self, text: list[bytes]) -> list[tuple[Template, int, float]]:
        """(template, first word of its first key phrase, share of its words found there) of each notice."""
        postings, hits = self.postings, defaultdict(list)
        for place, word in enumerate(text):
            if word in postings:
                for number, at in postings[word]:
                    hits[number].append((place - at, at))
        found = []
        for number, starts in hits.items():
            template, taken = self.templates[number], set()
            starts.sort()
            first, near = 0, Counter()
            for start, at in starts:
                near[at] += 1
                while starts[first][0] < start - template.slack:
                    near[starts[first][1]] -= 1
                    first += 1
                if sum(n > 0 for n in near.values()) >= self.needed[number]:
                    places = template.key_places(text, starts[first][0], start)
                    if places and places[0] not in taken:
                        taken.add(places[0])
                        found.append((template, places[0], template.agreement(text, places[0] - template.keys[0][0])))
        return found


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: words, places and labels of the short forms, all labels, and the largest share of a notice's words.

    ``first_word`` and ``last_word`` are the smallest and largest first word of a short form, from 0. A missing
    text counts as empty: no words, no labels, score 0.
    """
    def columns():
        index = RareWordIndex()

        def convert(texts):
            rows = []
            for value in texts:
                found = words(value)
                hits = index.scan(found)
                places = [start for template, start, _ in hits if not template.slack]
                rows.append((len(found), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted({t.label for t, _, _ in hits if not t.slack})),
                             ",".join(sorted({t.label for t, _, _ in hits})), max((s for *_, s in hits), default=0.0)))
            return list(zip(*rows, strict=True))

        return convert

    return map_texts(docs, key, text, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                                      "labels string, score double", columns)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document of a folder's ``documents`` table."""
    return scan_licences(spark.read.parquet(table_path(folder, "documents")))
