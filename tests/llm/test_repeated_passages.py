"""Removal of repeated passages against a comparison of all windows, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pretlake.llm import repeats
from pretlake.llm import text_arrays as ta
from pretlake.llm.byte_dedup import remove_repeated_passages
from pretlake.llm.passage_dedup import remove_repeated_word_passages


def every_window(rows, size, split, within):
    """Covered positions by id and text, from a dictionary of all windows."""
    first, docs = {}, [(i, split(t or "")) for i, t in rows]
    for i, units in docs:
        for x in range(len(units) - size + 1):
            key = tuple(units[x : x + size])
            first[key] = min(first.get(key, (i, x)), (i, x))
    out = []
    for i, units in docs:
        gone = set()
        for x in range(len(units) - size + 1):
            f = first[tuple(units[x : x + size])]
            if (f < (i, x)) if within else f[0] < i:
                gone.update(range(x, x + size))
        out.append((i, len(units), len(gone), [u for x, u in enumerate(units) if x not in gone]))
    return out


def invented_corpus(seed: int):
    rng = random.Random(seed)
    vocabulary = ["ab", "é", "code", "the", "of", "wörter", "x", " ", "mixed\x00nul"]
    passages = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(15, 60))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "a" * 400), (4, "a" * 130 + "b"), (5, "la " * 90), (6, "la " * 30)]
    for i in range(7, 60):
        pieces = []
        for _ in range(rng.randint(1, 6)):
            pieces.append(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choice(vocabulary) + str(rng.randint(0, 30)) for _ in range(20)))
        rows.append((i, rng.choice([" ", "\n", "  "]).join(pieces)))
    rows += [(60 + i, rows[10 + i][1]) for i in range(5)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(documents, seed):
    rows = invented_corpus(seed)
    want = {i: (n, g, bytes(k)) for i, n, g, k in every_window(rows, 50, lambda t: list(t.encode()), False)}
    got = remove_repeated_passages(documents(rows)).collect()
    assert {r.doc_id: (r["size"], sum(s.length for s in r.removed), bytes(r.kept)) for r in got} == want
    for r in got:
        ends = [s.start + s.length for s in r.removed]
        assert all(a < s.start for a, s in zip(ends, r.removed[1:])), "removed spans are maximal"


@pytest.mark.parametrize("seed", [1, 2])
def test_words(documents, seed):
    rows = invented_corpus(seed)
    want = {i: (n, g, b" ".join(k)) for i, n, g, k in every_window(rows, 20, lambda t: t.encode().split(), True)}
    got = remove_repeated_word_passages(documents(rows)).collect()
    assert {r.doc_id: (r["size"], sum(s.length for s in r.removed), bytes(r.kept)) for r in got} == want


def test_text_that_repeats_itself_in_one_document_only(documents):
    """Invented texts of short periods; none has a companion that would bring its windows up for comparison."""
    rows = [(i, " ".join(f"w{i}x{k % period}" for k in range(length))) for i, (period, length) in enumerate([(1, 20), (1, 21), (1, 300), (5, 25), (7, 90), (12, 33), (19, 60), (20, 40), (33, 99)])]
    rows += [(20, " ".join(f"u{k}" for k in range(40)) + " na" * 35 + " " + " ".join(f"v{k}" for k in range(40)))]
    want = {i: (n, g, b" ".join(k)) for i, n, g, k in every_window(rows, 20, lambda t: t.encode().split(), True)}
    got = remove_repeated_word_passages(documents(rows)).collect()
    assert {r.doc_id: (r["size"], sum(s.length for s in r.removed), bytes(r.kept)) for r in got} == want


def test_repeated_and_missing_ids_and_more_columns(documents):
    one, two = "first passage " * 9, "another text, quite different " * 6
    rows = [(1, one, 5), (1, one, 6), (1, two, 7), (2, two, 8), (None, one, 9)]
    got = remove_repeated_passages(documents(rows, "doc_id long, text string, size int")).collect()
    gone = sorted((str(r.doc_id), r["size"], sum(s.length for s in r.removed)) for r in got)
    assert gone == sorted([("1", len(one), 0), ("1", len(one), 0), ("1", len(two), 0), ("2", len(two), len(two)), ("None", len(one), len(one))])


def test_word_passages_of_repeated_and_missing_ids(documents):
    """Invented texts: rows of equal id and text are one text, which must not vanish from all of them."""
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(45)) for name in "abcd")
    rows = [(1, one), (1, one), (1, two), (2, one), (2, two + " own words"), (3, three + " " + three), (3, three + " " + three)]
    rows += [(None, four), (None, four), (None, four), (None, one)]
    got = remove_repeated_word_passages(documents(rows)).collect()
    want = [(1, one), (1, one), (1, two), (2, ""), (2, "own words"), (3, three), (3, three), (None, four), (None, four), (None, four), (None, "")]
    assert sorted((str(r.doc_id), r.kept.decode()) for r in got) == sorted((str(i), t) for i, t in want)


def test_different_surroundings_of_a_common_passage_stay(documents):
    """Invented letters around one passage. Among so many, some differ although half the bits of their hashes agree."""
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, 1 << 20, dtype=np.uint8)
    least = int(np.argmin(ta.gram_hashes(ta.running_sums(ta.byte_symbols(letters)), 24)))
    texts = rng.integers(97, 123, (250_000, 50), dtype=np.uint8)
    texts[:, 13:37] = letters[least : least + 24]
    starts = np.arange(len(texts)) * 50
    half = ta.span_hashes(ta.running_sums(ta.byte_symbols(texts.ravel())), starts, starts + 50).astype(np.uint32)
    order = np.argsort(half)
    alike = np.flatnonzero(half[order][1:] == half[order][:-1])
    chosen = np.union1d(order[alike], order[alike + 1])
    assert len(chosen) > 1
    rows = [(int(i), texts[i].tobytes().decode()) for i in chosen]
    assert sorted((r.doc_id, r.kept.decode()) for r in remove_repeated_passages(documents(rows)).collect()) == rows


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []
    assert remove_repeated_word_passages(documents([])).collect() == []


def test_text_beyond_a_groups_share_is_dealt_into_more_groups(spark, monkeypatch):
    assert repeats._groups(8, 6_000_000_000) * repeats._BYTES_PER_GROUP >= 6_000_000_000
    assert repeats._groups(8, 100) == 8
    documents = spark.createDataFrame(invented_corpus(3), "doc_id long, text string")
    few = sorted(map(tuple, remove_repeated_passages(documents).collect()))
    monkeypatch.setattr(repeats, "_BYTES_PER_GROUP", 500)
    assert sorted(map(tuple, remove_repeated_passages(documents).collect())) == few
