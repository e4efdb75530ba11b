"""Text statistics against plain loops, and rules learned from invented documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pretlake.llm.quality_rules import good_documents, judge_documents, text_statistics

LABELS = "doc_id long, quality int"


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(documents):
    rng = random.Random(9)
    bits = ["a", "b", "é", "🙂", "c|", "#", "\n", " ", "  ", "\t", "\n\n", " ", "\r"]
    rows = [(0, None), (1, ""), (2, "a a a a"), (3, "a b"), (4, "x y z x y z")]
    rows += [(i, "".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randint(1, 90)))) for i in range(5, 150)]
    found = documents(rows).select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for r in found:
        assert tuple(r)[1:6] == plain_statistics(rows[r.doc_id][1]), rows[r.doc_id]


def test_long_text_without_repeats(spark):
    """Among millions of windows some would look equal if their hashes were shortened."""
    numbers = F.array_join(F.sequence(F.lit(1), F.col("id")), " ")
    found = spark.range(4_200_000, 4_200_001).select(text_statistics(numbers).alias("s")).select("s.n_words", "s.n_repeat_words").first()
    assert tuple(found) == (4_200_000, 0)


def invented(n: int, seed: int):
    """Documents of odd ids are bad: shouted, full of symbols, or pieces of tables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    rows = []
    for i in range(n):
        own = [word() for _ in range(rng.randint(60, 200))]
        if i % 2:
            own = rng.choice([[w.upper() + "!!" for w in own], [w + "$$%" for w in own], [f"{w} |" for w in own]])
        rows.append((i, " ".join(own)))
    return rows


def test_held_out_accuracy(documents):
    rows = invented(600, 1)
    labels = documents([(i, 1 - i % 2) for i, _ in rows[:300]] + [(5, None), (None, 0), (9999, 1)], LABELS)
    table = documents([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    judged, rules = judge_documents(table, labels)
    assert rules
    right = [r.kept == (r.doc_id % 2 == 0) for r in judged.select("row.doc_id", "kept").collect() if r.doc_id >= 300]
    assert sum(right) >= 0.97 * len(right)
    kept = good_documents(table, labels)
    assert kept.columns == table.columns and all(r.doc_id % 2 == 0 for r in kept.where("doc_id < 300").collect())


def test_no_labels_and_empty_tables(documents):
    rows = [(1, "word " * 10), (2, " ".join(f"w{i}" for i in range(80))), (3, None), (None, " ".join(f"v{i}" for i in range(80)))]
    assert {r.doc_id for r in good_documents(documents(rows), documents([], LABELS)).collect()} == {2, None}
    assert good_documents(documents([]), documents([(1, 0)], LABELS)).collect() == []
