"""Benchmark items planted in invented documents."""

from __future__ import annotations

import random

import pytest

from pretlake.llm import decontamination
from pretlake.llm.decontamination import benchmark_matches, without_benchmark_items


def corpus():
    rng = random.Random(8)
    text = lambda n: [rng.choice("abcdefghij") + str(rng.randint(0, 99)) for _ in range(n)]
    items = [(k, " ".join(text(rng.randint(5, 60)))) for k in range(40)] + [(100, None), (101, "")]
    docs = [(i, " ".join(text(300))) for i in range(20)] + [(20, None), (21, ""), (22, "too few words")]
    for i, (_, item) in enumerate(items[:40]):
        around = text(2000)
        own = item.split()
        if i % 3 == 1:
            own = own[: max(5, round(len(own) * 0.95))]
        if i % 3 == 2:
            own[len(own) // 2] = "other"
        docs.append((100 + i, " ".join([*around[:1000], ", ".join(own).upper(), *around[1000:]])))
    return docs, items


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_short_items_match_as_whole_sequences(documents):
    items = documents([(1, "Two words"), (2, "one"), (3, "")], "item_id long, text string")
    docs = documents([(1, "here are TWO, words."), (2, "two other words"), (3, "someone"), (4, "One"), (5, "x " * 200_000 + "one"), (6, "two"), (7, "words"), (8, None)])
    assert sorted((r.doc_id, r.item_id, r.containment) for r in benchmark_matches(docs, items).collect()) == [(1, 1, 1.0), (4, 2, 1.0), (5, 2, 1.0)]
    assert without_benchmark_items(docs, items).count() == 8
    assert without_benchmark_items(docs, items, least_words=2).count() == 7


def test_containment_exactly_at_the_threshold(documents):
    words = [f"w{n}" for n in range(104)]
    half = " ".join(words[:59])  # 55 of its 100 shingles
    found = benchmark_matches(documents([(1, half)]), documents([(1, " ".join(words))], "item_id long, text string"), threshold=0.55).collect()
    assert [r.containment for r in found] == [0.55]


@pytest.mark.parametrize("block", [16_000_000, 2_000])
def test_matches(documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block)
    docs, items = corpus()
    want = {
        (d, k): len(shingles(t) & s) / len(s) for d, t in docs for k, item in items if (s := shingles(item)) and len(shingles(t) & s) >= 0.8 * len(s)
    }
    table = documents(items, "item_id long, text string")
    found = benchmark_matches(documents(docs), table).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == want and len(found) == len(want) > 20
    kept = without_benchmark_items(documents([(*d, 1) for d in docs], "doc_id long, text string, item_id int"), table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _ in docs} - {d for d, _ in want})


def test_empty_tables(documents):
    docs, items = corpus()
    assert benchmark_matches(documents([]), documents(items, "item_id long, text string")).collect() == []
    none = documents([], "item_id long, text string")
    assert benchmark_matches(documents(docs), none).collect() == []
    assert without_benchmark_items(documents(docs), none).count() == len(docs)
