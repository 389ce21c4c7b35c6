"""Find licence notices by their rarest words and the places these stand at.

A licence word's document frequency over the whole table tells how rare it
is. The rarest licence words of a text are looked up in an index of the
templates. A template may start only where all its indexed words agree, at the
distances they have in it, and counts if its mandatory phrase stands there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import texts

# What a word is made of, in UTF-8: digits, letters and all bytes beyond ASCII.
WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32
                   for b in bytes(range(256)).lower())
# Rare words of each template's phrase that are indexed.
ANCHORS = 3


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the phrase that must be among them."""

    label: str
    text: str
    phrase: str = ""

    @property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @property
    def required(self) -> list[bytes]:
        return words_of(self.phrase or self.text)


# Names of licences; each place of such a phrase counts.
NAMES = [
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
]
# Common notices, in full where they are short, and the part that tells them apart.
NOTICES = [
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""", "free of charge to any person obtaining a copy"),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             "distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:""", "redistribution and use in source and binary forms"),
    Template("apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
             "apache license version 2 0"),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    Template("gpl-3.0", """
        you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
        Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
             "gnu general public license as published by the free software foundation either version 3"),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    Template("gpl-2.0", """
        you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
        Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
             "gnu general public license as published by the free software foundation either version 2"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    Template("mpl-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "mozilla public license"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Template("proprietary", "All rights reserved. Unauthorized copying of this file is strictly prohibited",
             "unauthorized copying of this file"),
]


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in small letters."""
    return text.encode().translate(WORD_BYTES).split()


def scan_licenses(docs: DataFrame, names: list[Template] = NAMES, notices: list[Template] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence labels.

    Columns: ``doc_id``, ``n_words``; ``n_names``, ``first_word``,
    ``last_word`` and ``name_labels`` for the phrases ``names`` (all places,
    their smallest and largest word position from 0, null without any);
    ``labels``, those of ``names`` and ``notices``; and ``score``, the largest
    share of a template's words found in place, weighted by rarity.

    Labels are sorted, distinct and comma-joined. Null and empty texts have no
    words and no labels. Repeated rows each give a row. The words of the
    templates, not of the table, bound what reaches the driver.
    """
    source = texts(docs, id_col, text_col)
    index = RareWordIndex(names, notices, *_frequencies(source, names + notices))
    schema = T.StructType([
        source.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("n_names", T.LongType()), T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()), T.StructField("name_labels", T.StringType()),
        T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(words_of(text)) for text in batch["text"].to_pylist()]
            if found:
                columns = [pa.array(column, field.type) for column, field in zip(zip(*found), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema=arrow)

    return source.mapInArrow(scan, schema)


def _frequencies(source: DataFrame, templates: list[Template]) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the templates occurs, and the number of texts."""
    vocabulary = {word for template in templates for word in template.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(vocabulary.intersection(words_of(text)))
                seen[b""] += 1
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    rows = source.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()
    counts = {bytes(row.word): row.n for row in rows}
    return counts, counts.pop(b"", 0)


class RareWordIndex:
    """Postings of the templates' rarest words: in which template, and where."""

    def __init__(self, names: list[Template], notices: list[Template],
                 frequency: dict[bytes, int], texts_read: int):
        def rarity(word: bytes) -> float:
            return math.log((texts_read + 1) / (frequency.get(word, 0) + 1)) + 1e-6

        self.templates = []
        self.needed: list[set[bytes]] = []
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, template in enumerate([*names, *notices]):
            words, required = template.words, template.required
            starts = [i for i in range(len(words) - len(required) + 1)
                      if words[i:i + len(required)] == required]
            if not starts:
                raise ValueError(f"{template.label}: its phrase isn't in its text")
            self.templates.append((template.label, words, required, starts[0],
                                   [rarity(word) for word in words], number < len(names)))
            # Words of the phrase must all be there, so that looking for several misses no place.
            inside = range(starts[0], starts[0] + len(required))
            places = sorted(inside, key=lambda i: (-rarity(words[i]), i))[:ANCHORS]
            self.needed.append({words[i] for i in places})
            for place in places:
                postings.setdefault(words[place], []).append((number, place))
        # Rarest first.
        self.postings = dict(sorted(postings.items(), key=lambda item: (-rarity(item[0]), item[0])))
        self.anchors = frozenset(postings)

    def alignments(self, words: list[bytes]) -> dict[int, set[int]]:
        """For each template, where it may start in the text: where all its indexed words agree."""
        present = self.anchors.intersection(words)
        # None: not looked for yet.
        starts: dict[int, set[int] | None] = {
            number: None for number, needed in enumerate(self.needed) if needed <= present}
        for word, posted in self.postings.items():
            wanted = [(number, place) for number, place in posted if number in starts]
            found = _places(words, word) if wanted else []
            for number, place in wanted:
                here = {at - place for at in found}
                starts[number] = here if starts[number] is None else starts[number] & here
        return {number: found for number, found in starts.items() if found}

    def scan(self, words: list[bytes]) -> tuple:
        """The columns after ``doc_id`` for one text."""
        places, name_labels, labels, score = [], set(), set(), 0.0
        for number, starts in self.alignments(words).items():
            label, template, required, phrase, rarity, is_name = self.templates[number]
            for start in starts:
                at = start + phrase
                if at < 0 or words[at:at + len(required)] != required:
                    continue
                labels.add(label)
                if is_name:
                    name_labels.add(label)
                    places.append(at)
                in_place = sum(weight for i, (word, weight) in enumerate(zip(template, rarity))
                               if 0 <= start + i < len(words) and words[start + i] == word)
                score = max(score, min(1.0, in_place / sum(rarity)))
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(name_labels)), ",".join(sorted(labels)), score)


def _places(words: list[bytes], word: bytes) -> list[int]:
    found, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        found.append(at)
    return found
