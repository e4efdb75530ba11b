"""The whole corpus pipeline on invented documents: each stage's removals, odd rows and empty tables."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def stored(spark, folder, docs, items, labels):
    for name, rows, schema in (("documents", docs, DOCS), ("benchmark", items, "item_id long, text string"), ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages(spark, scratch_dir):
    rng = random.Random(9)
    text = lambda lines: "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(lines))
    docs = [(i, text(8), "en", "ab"[i % 2], 0, "x") for i in range(60)]
    item, copied = text(1), text(4)
    docs.append((100, text(4) + "\n" + item + "\n" + text(4), "en", "a", 0, "leak"))
    docs.append((101, docs[3][1], "en", "b", 0, "copy"))
    docs += [(i, text(6) + "\n" + copied, "en", "a", 0, "lines") for i in (102, 103)]
    docs += [(104, None, None, None, None, None), (105, "", None, None, 0, None), (106, "far too short", "en", "a", 13, ""), (None, text(8), "en", None, 0, None)]
    folder = stored(spark, scratch_dir, docs + [docs[5]], [(1, item), (2, None)], [(i, 1, 0) for i in range(40)])
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
    found = {r.doc_id: r for r in kept.collect()}
    # A copy loses all its lines first; documents without words then count as duplicates of each other.
    assert set(found) == {*range(60), 101, 102, 103, None} and kept.count() == len(found) and found[101].text == ""
    assert copied in found[102].text and found[103].n_chars == len(found[103].text) and copied.split()[0] not in found[103].text
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == ["shard", "place", "at", "source", "doc_id", "text"]
    # The mix leaves out blocks of a source above its target.
    taken = {r.doc_id for r in mixed.collect()}
    assert taken <= set(found) and len(taken) > len(found) / 2


def test_empty_tables(spark, scratch_dir):
    assert corpus_pipeline.run(spark, stored(spark, scratch_dir, [], [], [])).collect() == []
