"""Finds benchmark items inside training documents.

A document that holds an item contains most of its word shingles, but is often
thousands of times longer, so whole-document MinHash signatures say nothing.
Each item is instead represented by its own smallest shingle hashes. If a
document has at least ``threshold`` of an item's ``s`` shingles, it has one of
any ``s - ceil(threshold s) + 1`` of them, so that many smallest hashes miss no
such document. Items are partitioned by size; in a partition only document
hashes up to its largest representative are looked up. Documents that hold one
are then compared with the item's shingles themselves. An item with fewer words than
a shingle is one shorter shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pretlake.llm import text_arrays as ta
from pretlake.llm.common import documents_of

#: Text of items that tasks hold at once; more items are searched block by block.
ITEM_BLOCK_BYTES = 16_000_000


def _shingles(text: str | None, size: int, least: int) -> list[bytes]:
    """Distinct shingles of an item; its whole word sequence if that is shorter; none below ``least`` words."""
    words = (text or "").encode().translate(ta.PLAIN).split()
    size = min(size, len(words))
    return sorted({b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}) if len(words) >= max(1, least) else []


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each row's range of words."""
    plain = np.frombuffer(ta.PLAIN, np.uint8)[data]
    starts, ends, rows = ta.word_bounds(plain, offsets)
    return ta.gram_hashes(ta.running_sums(ta.word_hashes(plain, starts, ends)), size), rows


def _representatives(items: list[list[bytes]], threshold: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each size partition: words of a shingle, the items' smallest shingle hashes in order, and the item of each."""
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for item, shingles in enumerate(items):
        if shingles:
            size = shingles[0].count(b" ") + 1
            data, offsets = ta.text_buffer(pa.array([s.decode() for s in shingles]))
            hashes = np.sort(_shingle_hashes(data, offsets, size)[0][::size])
            # What rounding adds to a whole number must not ask for one shingle more.
            needed = len(shingles) - math.ceil(threshold * len(shingles) - 1e-9) + 1
            found.setdefault((size, len(shingles).bit_length()), []).extend((int(h), item) for h in hashes[:needed])
    return [(size, np.array([h for h, _ in rows], np.uint64), np.array([i for _, i in rows])) for (size, _), rows in ((k, sorted(v)) for k, v in found.items())]


def _search(items: pa.Table, size: int, threshold: float, least: int) -> Callable[[pa.Array], pa.Array]:
    shingles = [_shingles(t, size, least) for t in items["text"].to_pylist()]
    partitions = _representatives(shingles, threshold)
    ids = pa.concat_arrays(items["item_id"].chunks) if items["item_id"].num_chunks else pa.array([], items["item_id"].type)

    def search(texts: pa.Array) -> pa.Array:
        data, offsets = ta.text_buffer(texts)
        found: list[tuple[int, int, float]] = []
        for i, j in ta.slices(offsets):
            own = data[offsets[i] : offsets[j]]
            by_size = {n: _shingle_hashes(own, offsets[i : j + 1] - offsets[i], n) for n in {n for n, _, _ in partitions}}
            candidates = set()
            for words_each, keys, item in partitions:
                hashes, rows = by_size[words_each]
                at = np.flatnonzero(hashes <= keys[-1])
                first = np.searchsorted(keys, hashes[at])
                hit = keys[first] == hashes[at]
                row = np.searchsorted(rows, at[hit], "right") - 1
                for r, k, h in zip(row.tolist(), first[hit].tolist(), hashes[at[hit]].tolist(), strict=True):
                    while k < len(keys) and keys[k] == h:
                        candidates.add((r, int(item[k])))
                        k += 1
            words: dict[int, bytes] = {}
            for r, k in sorted(candidates):
                if r not in words:
                    words = {r: b" %b " % b" ".join(data[offsets[i + r] : offsets[i + r + 1]].tobytes().translate(ta.PLAIN).split())}
                share = sum(b" %b " % s in words[r] for s in shingles[k]) / len(shingles[k])
                if share >= threshold:
                    found.append((i + r, k, share))
        row, item, share = (list(c) for c in zip(*found, strict=True)) if found else ([], [], [])
        ends = np.cumsum(np.append(0, np.bincount(np.array(row, int), minlength=len(texts)))).astype(np.int32)
        matches = pa.StructArray.from_arrays([ids.take(pa.array(item, pa.int64())), pa.array(share, pa.float64())], ["item_id", "containment"])
        return pa.ListArray.from_arrays(pa.array(ends), matches)

    return search


def _with_matches(items: DataFrame, shingle: int, threshold: float, least: int) -> list[Callable]:
    """One function of a text column for each block of items; it lists the items a text holds."""
    items = items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // ITEM_BLOCK_BYTES
    kind = T.ArrayType(T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("containment", T.DoubleType())]))

    def searched(block: int) -> Callable:
        search = _search(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow(), shingle, threshold, least)

        def matches(texts: pa.Array) -> pa.Array:
            return search(texts)

        return F.arrow_udf(matches, kind)

    return [searched(b) for b in range(blocks)]


def benchmark_matches(documents: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The items (``item_id``, ``text``) that each document (``doc_id``, ``text``) holds.

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's
    distinct word shingles that the document has, from ``threshold`` up. Case
    and punctuation do not count. An item with fewer words than a shingle matches
    where they stand one after the other. Null texts and texts without a word
    match nothing, and an empty table gives no rows. Repeated rows of either
    table give repeated matches.
    """
    found = None
    for matches in _with_matches(items, shingle, threshold, least=1):
        rows = documents.select("doc_id", F.explode(matches("text")).alias("match")).select("doc_id", "match.*")
        found = rows if found is None else found.union(rows)
    return found


def without_benchmark_items(documents: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8, least_words: int = 5) -> DataFrame:
    """The documents that hold no item of ``least_words`` words or more, with all their columns.

    Shorter items, such as single words, also stand in clean documents. An empty
    table of items leaves all documents.
    """
    for matches in _with_matches(items, shingle, threshold, least_words):
        documents = documents.where(F.size(matches(documents["text"])) == 0)
    return documents


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found."""
    return benchmark_matches(documents_of(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
