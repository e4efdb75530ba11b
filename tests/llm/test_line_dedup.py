"""Removal of repeated lines against a plain loop, on invented texts."""

from __future__ import annotations

import random

from pretlake.llm.line_dedup import remove_repeated_lines


def plain_loop(rows):
    seen, out = set(), {}
    for i, text in rows:
        if text is None:
            out[i] = None
            continue
        lines = text.split("\n")
        own = [k for k, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(own) - 2):
            window = tuple(lines[k] for k in own[a : a + 3])
            if window in seen:
                gone.update(own[a : a + 3])
            seen.add(window)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_lines(documents):
    rng = random.Random(4)
    lines = [f"line {k}" for k in range(12)] + ["", "  ", "ligne é"]
    rows = [(0, None), (1, ""), (2, "one"), (3, "\n\n\n"), (4, "a\nb\nc\na\nb\nc\na")]
    rows += [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 25)))) for i in range(5, 60)]
    table = documents([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, gone string, content int")
    found = remove_repeated_lines(table)
    assert found.columns == table.columns
    assert {r.doc_id: r.text for r in found.collect()} == plain_loop(rows)


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = "a\nb\nc"
    found = remove_repeated_lines(documents([(1, text), (1, text), (1, "d\n" + text), (None, text)])).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) in (
        [("1", text), ("1", text), ("1", "d"), ("None", "")],
        [("1", ""), ("1", ""), ("1", "d\n" + text), ("None", "")],
    )
    assert remove_repeated_lines(documents([])).collect() == []
