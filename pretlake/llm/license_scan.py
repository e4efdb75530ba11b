"""Finds license statements in documents.

A block of text matches a license template if it holds at least ``threshold`` of
the template's distinct words. Statements are often wrapped, so a block is a run
of lines: from each line on, as many as a statement of the template's length can
reach that begins in it. Words are ordered by how many lines of the corpus hold
them, rarest first. A block can match only if

* it has one of the template's first ``n - needed + 1`` words in that order, as
  ``needed`` of all ``n`` are to be found (prefix filter),
* it has at least ``needed`` words (length filter), and
* template and block have enough words left from the first shared one on
  (positional filter).

The positional filter counts what either side has left: from its rarest shared
word on, a block must still hold enough words that any template uses. Whatever
passes is compared in full, so that every matching block is found and common
words never cause a comparison.
"""

from __future__ import annotations

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import documents_of
from pretlake.llm.text_arrays import PLAIN

#: Phrases that name a license wherever their words stand next to each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Usual wordings of license statements, and the label of each.
TEMPLATES = {
    "This work is licensed under the GNU General Public License": "gpl-notice",
    "Licensed under the Apache License, Version 2.0": "apache-notice",
    "Released under the MIT License": "mit-notice",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit-terms",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd-terms",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software.""": "mit-full",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.""": "bsd-2-clause",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""": "apache-full",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
    details.""": "gpl-full",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc-terms",
}

_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"


def _plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def template_word_counts(documents: DataFrame, templates: dict[str, str] = TEMPLATES) -> dict[bytes, int]:
    """In how many lines of the corpus each template word stands."""
    known = {w for t in templates for w in _plain_words(t.encode())}

    def count(batches):
        total = dict.fromkeys(known, 0)
        for batch in batches:
            for text in batch["text"]:
                plain = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_LINES)
                if known.isdisjoint(plain.split()):
                    continue
                for line in plain.split(b"\n"):
                    for word in known.intersection(line.split()):
                        total[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(known, 0) | {bytes(r.word): r.n for r in counted.collect()}


#: As PLAIN, but lines stay apart.
_LINES = PLAIN[:10] + b"\n" + PLAIN[11:]


class _Templates:
    """Templates with their words in global order, rarest first."""

    def __init__(self, templates: dict[str, str], counts: dict[bytes, int], threshold: float):
        self.sets, self.by_word = [], {}
        known = {w for text in templates for w in _plain_words(text.encode())}
        self.rank = {word: rank for rank, word in enumerate(sorted(known, key=lambda w: (counts[w], w)))}
        for text, label in templates.items():
            ordered = sorted(set(_plain_words(text.encode())), key=lambda w: (counts[w], w))
            # What rounding adds to a whole number must not ask for one word more.
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            for word in ordered[: len(ordered) - needed + 1]:
                self.by_word.setdefault(word, []).append(len(self.sets))
            self.sets.append((frozenset(ordered), needed, label, len(_plain_words(text.encode()))))

    def enough_left(self, template: int, ranks: set[int]) -> bool:
        """Whether a block with words of these ranks can share enough words with the template: none of
        them is rarer than the first shared one, from which on both must have as many as needed."""
        own, needed, *_ = self.sets[template]
        first = min((rank for w in own if (rank := self.rank[w]) in ranks), default=len(self.rank))
        return sum(rank >= first for rank in ranks) >= needed

    def matches(self, lines: list[list[bytes]]) -> dict[str, float]:
        """Labels of the templates that a block of the lines matches, and the largest share of words found."""
        lines = [line for line in lines if line]
        ends = list(accumulate(map(len, lines)))
        near: dict[int, set[int]] = {}
        for i, line in enumerate(lines):
            for word in self.by_word.keys() & line:
                for template in self.by_word[word]:
                    near.setdefault(template, set()).add(i)
        ranks = [{self.rank[w] for w in self.rank.keys() & line} for line in lines] if near else []
        found: dict[str, float] = {}
        for template, places in near.items():
            own, needed, label, length = self.sets[template]
            starts = set()
            for i in places:
                start = i
                # A statement that begins with the last word of a line reaches length - 1 words further.
                while start >= 0 and (start == i or ends[i - 1] - ends[start] < length - 1):
                    starts.add(start)
                    start -= 1
            shared: dict[int, set[bytes]] = {}
            for start in starts:
                stop = start + 1
                while stop < len(lines) and ends[stop - 1] - ends[start] < length - 1:
                    stop += 1
                if ends[stop - 1] - ends[start] + len(lines[start]) < needed:
                    continue
                if not self.enough_left(template, set().union(*ranks[start:stop])):
                    continue
                block: set[bytes] = set()
                for i in range(start, stop):
                    if i not in shared:
                        shared[i] = own.intersection(lines[i])
                    block |= shared[i]
                if len(block) >= needed:
                    found[label] = max(found.get(label, 0.0), len(block) / len(own))
        return found


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Number of the word at which each occurrence of a phrase begins."""
    found, at, words, counted = [], joined.find(phrase), 0, 0
    while at >= 0:
        words += joined.count(b" ", counted, at)
        counted = at
        found.append(words)
        at = joined.find(phrase, at + 1)
    return found


def license_findings(text: Column, counts: dict[bytes, int], templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.8) -> Column:
    """Words of a text, where it names licenses, and the labels found, as one struct."""
    ordered = _Templates(templates, counts, threshold)
    sought = [(b" %b " % b" ".join(_plain_words(p.encode())), label) for p, label in phrases.items()]

    def scan(value: bytes) -> tuple:
        lined = value.translate(_LINES)
        words = lined.split()
        places, labels, score = [], set(), 0.0
        if not ordered.by_word.keys().isdisjoint(words):
            matched = ordered.matches([line.split() for line in lined.split(b"\n")])
            labels, score = set(matched), max(matched.values(), default=0.0)
        joined = b" %b " % b" ".join(words)
        base = set()
        for phrase, label in sought:
            if own_places := _places(joined, phrase):
                places += own_places
                base.add(label)
        score = 1.0 if base else score
        return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(base | labels), score

    @F.arrow_udf(f"struct<{_FOUND.replace(' ', ': ').replace(',:', ',')}>")
    def findings(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(scan(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts), strict=True)) or [[]] * 7
        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        names = [part.split(" ")[0] for part in _FOUND.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return findings(text)


def scan_licenses(
    documents: DataFrame, templates: dict[str, str] | DataFrame = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.8
) -> DataFrame:
    """License phrases and statements in every document.

    ``templates`` maps wordings to labels; it may be a small table with columns
    ``text`` and ``label``, such as a collection of full license texts.

    Words are runs of letters and digits, in lower case. Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (where the first and last of them start), ``base_labels`` (of phrases),
    ``labels`` (of phrases and templates) and ``score``: 1 if a phrase was found,
    else the largest share of a matching template's words, else 0. Null texts
    count as empty; every row gets a result.
    """
    if isinstance(templates, DataFrame):
        templates = {r.text: r.label for r in templates.where("text IS NOT NULL AND label IS NOT NULL").select("text", "label").collect()}
    counts = template_word_counts(documents, templates)
    found = license_findings(F.col("text"), counts, templates, phrases, threshold)
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, with labels joined by commas."""
    found = scan_licenses(documents_of(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
