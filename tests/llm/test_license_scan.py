"""License findings against a comparison of every block of lines with every template, on invented texts."""

from __future__ import annotations

import random
import re

from pretlake.llm.license_scan import PHRASES, TEMPLATES, _Templates, scan_licenses


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def blocks(text, length):
    """Every line, and the lines that any ``length`` consecutive words touch, each from its first to its last."""
    lines = [plain(line) for line in (text or "").split("\n")]
    of = [i for i, line in enumerate(lines) for _ in line]
    runs = {(i, i) for i in of} | {(of[k], of[min(k + length, len(of)) - 1]) for k in range(len(of))}
    return [{w for line in lines[a : b + 1] for w in line} for a, b in runs]


def test_findings(documents):
    rng = random.Random(7)
    pieces = [w for t in TEMPLATES for w in t.split()] + ["é", "other", "words", "\n", "\n", "CC-BY", "cc  by", "MIT.License"]
    rows = [(0, None), (1, ""), (2, "cc by cc by"), (3, "Apache\nLicense"), (4, "apachelicense")]
    rows += [(i, "\n".join(rng.sample([*TEMPLATES, "no license here", "plain text"], 2))) for i in range(5, 30)]
    rows += [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(1, 80)))) for i in range(30, 200)]
    for r in scan_licenses(documents([(*r, 1) for r in rows], "doc_id long, text string, score int")).collect():
        text = rows[r.doc_id][1]
        words = plain(text)
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        matched = {}
        for template, label in TEMPLATES.items():
            for block in blocks(text, len(plain(template))):
                share = len(set(plain(template)) & block) / len(set(plain(template)))
                if share >= 0.8:
                    matched[label] = max(share, matched.get(label, 0))
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == sorted({label for _, label in places}) and r.labels == sorted({*r.base_labels, *matched})
        assert r.score == (1.0 if places else max(matched.values(), default=0.0))


def test_wrapped_statements(documents):
    bsd = "All rights reserved.\n\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:"
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation files"
    words = "\n".join("Licensed under CC BY-SA 4.0".split())
    apart = "Redistribution and use in source and binary forms\n" + "something else entirely\n" * 6 + "with or without modification, are permitted"
    found = scan_licenses(documents([(1, bsd), (2, mit), (3, words), (4, apart)])).collect()
    labels = {r.doc_id: (r.labels, r.score) for r in found}
    assert labels[1] == (["bsd-terms"], 1.0) and labels[2] == (["mit-terms"], 1.0) and "cc-by-sa" in labels[3][0] and labels[4] == ([], 0.0)


def test_positional_filter_rejects_without_losing_a_match():
    """Common words before the rarest shared one do not help a block."""
    words = {f"w{n}".encode(): n for n in range(12)}
    ordered = _Templates({"w2 w4 w6 w8 w10": "even", " ".join(w.decode() for w in words): "all"}, words, 0.8)
    assert ordered.enough_left(0, {2, 4, 6, 8})
    assert not ordered.enough_left(0, {0, 1, 3, 4, 10}), "five known words, but only two from the first shared one on"


def test_templates_from_a_table(documents):
    table = documents([("all rights of this made up text are reserved", "made-up"), (None, "x"), ("y", None)], "text string, label string")
    rows = [(1, "Note:\nAll rights of this made-up\ntext are reserved."), (2, "all rights reserved"), (3, "word " * 200_000)]
    assert {r.doc_id: r.labels for r in scan_licenses(documents(rows), table).collect()} == {1: ["made-up"], 2: [], 3: []}


def test_full_notices(documents):
    full = {label: text for text, label in TEMPLATES.items() if len(text) > 120}
    found = scan_licenses(documents([(i, f"{text}\nOther words follow.") for i, text in enumerate(full.values())])).collect()
    assert len(full) == 5 and all(list(full)[r.doc_id] in r.labels for r in found)


def test_empty_table(documents):
    assert scan_licenses(documents([])).collect() == []
