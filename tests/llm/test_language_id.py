"""Languages of invented texts: held-out accuracy, proper probabilities and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pretlake.llm.language_id import learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["ka", "sch", "ein", "ung", "tz"], "cc": ["éa", "ño", "mi", "qu", "re"]}


def invented(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture
def learned(documents):
    rng = random.Random(3)
    rows = [(i, invented(lang, rng, 30), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(1000, "no language given", None), (1001, None, "aa"), (1002, "", "bb")]
    return learn_languages(documents(rows, "doc_id long, text string, lang string"))


def test_held_out_texts(documents, learned):
    rng = random.Random(4)
    rows = [(i, invented(lang, rng, 8), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    table = documents(rows, "doc_id long, text string, lang string")
    told = table.select("lang", learned.told(table.text).alias("told")).collect()
    assert sum(r.lang == r.told.lang for r in told) >= 0.98 * len(rows)
    assert all(1 / 3 <= r.told.score <= 1 for r in told)


def test_every_context_predicts_all_bytes_with_probability_one(learned):
    for tree in learned.trees:
        for context in [b"   ", b"ka ", b"kal", b"xyz", b"\xc3\xa9a", b"qqa"]:
            sequences = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32)
            assert tree.probability(sequences).sum() == pytest.approx(1, abs=1e-9)


def test_code_length_is_that_of_single_bytes(learned):
    texts = ["", "k", "ka lo", "ein ung", "héhé zz9" * 50]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    found = learned.code_lengths(data, offsets)
    for text, row in zip(texts, found, strict=True):
        padded = b"   " + text.encode()
        for tree, bits in zip(learned.trees, row, strict=True):
            own = [tree.probability(np.array([int.from_bytes(padded[i : i + 4])], np.uint32))[0] for i in range(len(text.encode()))]
            assert bits == pytest.approx(-np.log2(own).sum())


def test_odd_rows(documents, learned):
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (None, "ka lo mi"), (4, "ka lo mi"), (4, "ka lo mi"), (5, "ein ung " * 200_000)]
    table = documents([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    told = {(r.doc_id, r.told.lang) for r in table.select("doc_id", learned.told(table.text).alias("told")).collect()}
    assert told == {(1, "und"), (2, "und"), (3, "und"), (None, "aa"), (4, "aa"), (5, "bb")}


def test_nothing_to_learn_from(documents):
    empty = learn_languages(documents([], "doc_id long, text string, lang string"))
    table = documents([(1, "some text")])
    assert [r.told.lang for r in table.select(empty.told(table.text).alias("told")).collect()] == ["und"]
