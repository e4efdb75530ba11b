"""Trees of invented conversations against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pretlake.llm.conversation_trie import conversation_trie, trie_report

TURNS = "conv_id long, turn int, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def invented(rng: random.Random, longest: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns of few different texts, so that many conversations begin alike."""
    lengths = [0, 0, 1, 2, 7, 8, 9, 16, 17, longest]
    return {c: [(rng.choice(["user", "", "bot"]), "w " * rng.choice([0, 1, 1, 1])) for _ in range(rng.choice(lengths))] for c in rng.sample(range(100_000), 150)}


@pytest.mark.parametrize("seed", range(3))
def test_against_plain_tree(documents, seed):
    conversations = invented(random.Random(seed), 40)
    long_one = [("user", "same words")] * 500
    conversations |= {5: long_one, 6: long_one, 7: [*long_one[:333], ("user", "other words")]}
    turns = documents([(c, at, role or None, text or None) for c, own in conversations.items() for at, (role, text) in enumerate(own)], TURNS)
    ids = documents([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, trie_report(turns, ids).collect()), key=str) == expected(conversations)


def test_odd_rows(documents):
    rows = [(1, None, "user", "first"), (1, 0, "user", "second"), (2, 3, "user", "first"), (None, 0, "user", "nobody"), (3, 1, "user", "x " * 100_000)]
    rows += [(4, 0, "a", "same turn"), (4, 0, "b", "twice"), (5, 0, "b", "twice"), (5, 0, "a", "same turn")]
    nodes, ends = conversation_trie(documents([(*r, 9) for r in rows], TURNS + ", depth int"))
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in nodes.collect()}
    assert found == {(1, 0): (5, 3), (1, 1): (2, 1), (1, 2): (1, 0), (3, 1): (1, 0), (4, 1): (2, 1), (4, 2): (2, 0)}
    assert ends.join(nodes.withColumnRenamed("conv_id", "first"), "node").count() == 5


def test_empty_table(documents):
    assert trie_report(documents([], TURNS)).collect() == []
