"""Targets and taken words of mixes of invented sources."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pretlake.llm.mixing import BLOCK_WORDS, mix_sources, permuted, source_targets, taken_words


def reshared(sizes: dict, most: int = 3) -> dict:
    """Shares everything by weight, cuts off at the limit and shares the excess until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_names = dict.fromkeys(names, 0.0), set(names)
    left = sum(sizes.values())
    while left > 1e-9 and open_names:
        total = sum(weight[s] for s in open_names)
        for s in open_names:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], float(most * sizes[s])) for s in names}
        open_names = {s for s in open_names if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("seed", range(6))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 1, 40, 500, 100_000]) for name in ["b", "a", "é", "Z", None, "", "a b"][: rng.randint(1, 7)]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes), rel=1e-9)


def test_taken_words(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.choice([0, 1, 30, 400, 3000]))), rng.choice(["big", "big", "big", "mid", None])) for i in range(200)]
    rows += [(200, None, "mid"), (201, "only words of a tiny source here", "tiny"), (1, rows[1][1], rows[1][2]), (None, "no id at all", "big")]
    table = documents([(*r, 0) for r in rows], "doc_id long, text string, source string, start int")
    found = taken_words(table).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, source_of = reshared(sizes), {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for r in found:
        assert r.taken <= 3 * r["size"] and r.source_size == sizes[source_of[r.doc_id]]
        assert r.target == pytest.approx(want[source_of[r.doc_id]])
        taken[source_of[r.doc_id]] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.5
    assert sorted(map(str, taken_words(table.repartition(7)).collect())) == sorted(map(str, found)), "reruns agree"
    said = Counter(w for r in mix_sources(table).collect() for w in r.text.split())
    own = {w for _, text, _ in rows for w in (text or "").split()}
    assert set(said) <= own and sum(said.values()) == sum(taken.values())


def test_blocks_have_one_length(documents):
    """Whatever the size of the source; only its last block and the slot that reaches the target are shorter."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.choice([3, 90, 1500]))), source) for i, source in enumerate(["a"] * 60 + ["b"] * 8 + ["c"] * 3)]
    rows.append((900, "word " * 300_000, "long"))
    lengths = defaultdict(Counter)
    for r in mix_sources(documents(rows, "doc_id long, text string, source string")).collect():
        lengths[r.source][r.shard, r.place] += len(r.text.split())
    for source, blocks in lengths.items():
        repeats = 3
        assert sum(n != BLOCK_WORDS for n in blocks.values()) <= repeats + 1, source
        assert max(blocks.values()) <= BLOCK_WORDS


@pytest.mark.parametrize("count", [1, 2, 3, 5, 97, 100, 4097])
def test_permutation_is_keyed_and_scattered(spark, count):
    numbers = spark.range(count)
    found = numbers.select(*(permuted(F.col("id"), F.lit(count).cast("long"), F.lit(key)).alias(key) for key in ("a", "b"))).collect()
    for key in ("a", "b"):
        assert sorted(r[key] for r in found) == list(range(count))
    if count > 50:
        order = [r["a"] for r in found]
        assert sum(x["a"] == x["b"] for x in found) < count / 10
        steps = Counter((y - x) % count for x, y in zip(order, order[1:], strict=False))
        assert max(steps.values()) < count / 10 + 5, "no fixed stride"


def test_empty_table(documents):
    assert taken_words(documents([], "doc_id long, text string, source string")).collect() == []
