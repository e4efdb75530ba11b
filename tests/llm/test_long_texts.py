"""Very long texts, in tables whose other columns bear the names of results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pretlake.llm.byte_dedup import remove_repeated_passages
from pretlake.llm.chat_format import format_conversations, read_turns
from pretlake.llm.line_dedup import remove_repeated_lines
from pretlake.llm.passage_dedup import remove_repeated_word_passages
from pretlake.llm.quality_rules import judge_documents
from pretlake.llm.simhash import one_of_each

_random = random.Random(12)
LONG = "\n".join(" ".join(f"w{_random.randrange(10**6)}" for _ in range(10)) for _ in range(20_000))


@pytest.fixture
def table(documents):
    return documents([(i, text, 7, "x") for i, text in ((1, LONG), (2, LONG), (3, "short"))], "doc_id long, text string, size int, kept string")


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_word_passages])
def test_repeated_passages(table, remove):
    found = {r.doc_id: r for r in remove(table).collect()}
    assert bytes(found[1].kept).split() == LONG.encode().split() and bytes(found[2].kept) == b"" and bytes(found[3].kept) == b"short"


def test_lines_and_duplicates(table):
    assert {r.doc_id: r.text for r in remove_repeated_lines(table).collect()} == {1: LONG, 2: "", 3: "short"}
    assert sorted((r.doc_id, r["size"]) for r in one_of_each(table, shingle=4, distance=4).collect()) == [(1, 7), (3, 7)]


def test_quality(table, documents):
    judged, _ = judge_documents(table, documents([(1, 1), (1, 0), (2, None)], "doc_id long, quality int"))
    assert {r.row.doc_id: r.kept for r in judged.collect()} == {1: True, 2: True, 3: False}


def test_chat(documents):
    turns = documents([(1, 0, "user", LONG, "x"), (1, 1, "assistant", "ok", "y")], "conv_id long, turn int, role string, text string, pieces string")
    read = format_conversations(turns).select(read_turns(F.col("text")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in read] == [("user", LONG), ("assistant", "ok")]
