"""SimHash fingerprints and groups against definitions written out, on invented texts."""

from __future__ import annotations

import random

import xxhash

from pretlake.llm.simhash import components, linked_fingerprints, near_duplicates, one_of_each


def written_out(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(values: list[int], distance: int) -> dict[int, int]:
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_links_connect_all_neighbours(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        values.add(value := rng.getrandbits(64))
        for _ in range(rng.randint(0, 6)):
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 9])):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    want = reachable([v for v in values], 4)
    links = linked_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), 4)
    got = {r.node: r.root for r in components(links).collect()}
    groups = lambda roots: {frozenset(k for k in roots if roots[k] == r) for r in roots.values()}
    assert groups({signed(v): got.get(signed(v), signed(v)) for v in values}) == groups({signed(v): signed(r) for v, r in want.items()})


def test_groups_of_documents(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(900)]
    near = base[:450] + ["Changed"] + base[451:]
    texts = [None, "", " \n", "one", "ONE", "É é", " ".join(base), " ".join(base).upper(), "\n".join(near), " ".join(rng.choice(words) for _ in range(300))]
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(None, texts[6]), (12, texts[2])]
    found = near_duplicates(documents(rows)).collect()
    prints = {i: written_out(t) for i, t in rows if i is not None}
    root = reachable(sorted(set(prints.values())), 4)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16
            assert r.component_id == min(i for i in prints if root[prints[i]] == root[prints[r.doc_id]])
        else:
            assert r.component_id == 16
    kept = one_of_each(documents([(*r, "x") for r in rows], "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
    assert one_of_each(documents([])).collect() == []
