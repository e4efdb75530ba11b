"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in at most ``2 r`` bits have a value between them
that is within ``r`` bits of both. So every fingerprint is listed under all
values of its ball of radius ``r``, and whatever meets under one value is
linked to the smallest fingerprint there: no pairs within a group are listed,
and any two that should be linked are connected.

With 64 bits and a distance of 4 a ball has 2,081 values. Most fingerprints
have no neighbour at all, and a smaller search finds those first without losing
any link: leaving out the third of the bits that differs most, two neighbours
differ in at most half as many of the rest, where balls have about 45 values.
Only fingerprints that meet another one there get full balls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm import text_arrays as ta
from pretlake.llm.common import documents_of, parts, stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_THIRDS = tuple(np.uint64(sum(1 << b for b in range(a, z))) for a, z in ((0, 21), (21, 42), (42, 64)))
_PACKED = "part int, data binary"


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Bit b is set if it is set in over half of the hashes of the text's word shingles.

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, gaps + 1)[:n].tolist()
    ends = np.append(gaps, len(joined))[-n:].tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(42)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a long holding 64 unsigned bits; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _ball(radius: int, bits: np.uint64) -> np.ndarray:
    """All values with at most ``radius`` of the given bits set."""
    own = [1 << b for b in range(64) if int(bits) >> b & 1]
    return np.array([sum(c) for c in chain.from_iterable(combinations(own, r) for r in range(radius + 1))], np.uint64)


def _dealt(keys: np.ndarray, values: np.ndarray, n_parts: int) -> pa.RecordBatch:
    part = (keys % np.uint64(n_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    keys, values = keys[order] >> np.uint64(16), values[order]
    ids, starts = np.unique(part[order], return_index=True)
    cuts = np.append(starts, len(part))
    data = [ta.packed(keys[a:b], values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])


def _listed(balls: list[tuple[np.uint64, np.ndarray]], n_parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists every fingerprint under each value of its balls; a ball flips only the bits of its mask."""
    at_once = max(1, 2_000_000 // sum(len(flips) for _, flips in balls))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            for i in range(0, len(own), at_once):
                some = own[i : i + at_once]
                keys = [ta.scrambled(((some & mask)[:, None] ^ flips).ravel() + np.uint64(salt)) for salt, (mask, flips) in enumerate(balls)]
                yield _dealt(np.concatenate(keys), np.concatenate([np.repeat(some, len(flips)) for _, flips in balls]), n_parts)

    return listed


def _met(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints in order of the value they are listed under, where each value begins, and how many it has."""
    keys, values = ta.unpacked(group["data"].to_pylist(), np.uint64, np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return values, first, np.diff(np.append(first, len(keys)))


def _with_company(group: pa.Table) -> pa.Table:
    values, first, count = _met(group)
    return pa.table({"fingerprint": np.unique(values[np.repeat(count > 1, count)]).view(np.int64)})


def _links(distance: int) -> Callable[[pa.Table], pa.Table]:
    def link(group: pa.Table) -> pa.Table:
        values, first, count = _met(group)
        least = np.repeat(np.minimum.reduceat(values, first), count) if len(first) else values
        apart = np.bitwise_count(values ^ least)
        real = (apart > 0) & (apart <= distance)
        pairs = np.unique(np.stack([values[real], least[real]], axis=1), axis=0)
        return pa.table({"a": np.ascontiguousarray(pairs[:, 0]).view(np.int64), "b": np.ascontiguousarray(pairs[:, 1]).view(np.int64)})

    return link


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints up to ``distance`` bits apart, an even number."""
    if distance % 2 or distance < 0:
        raise ValueError(f"the distance has to be even, not {distance}")
    n_parts = parts(fingerprints.sparkSession)
    every_bit = np.uint64((1 << 64) - 1)
    rest = distance - -(-distance // 3)
    balls = [(every_bit ^ third, _ball(-(-rest // 2), every_bit ^ third)) for third in _THIRDS]
    met = fingerprints.mapInArrow(_listed(balls, n_parts), _PACKED).groupBy("part").applyInArrow(_with_company, "fingerprint long")
    full = [(every_bit, _ball(distance // 2, every_bit))]
    listed = met.distinct().mapInArrow(_listed(full, n_parts), _PACKED)
    links = listed.groupBy("part").applyInArrow(_links(distance), "a long, b long").distinct()
    # A fingerprint has at most one link for each value of its ball. Tying all it is linked to
    # to the least of them leaves many equal links in large groups.
    tied = links.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("others"))
    return tied.select(F.explode(F.array_append("others", F.col("a"))).alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest value reachable from each linked value, as (node, root).

    Every step passes the smallest known root to all neighbours and then
    replaces it by its own root, so long chains shorten by half or more.
    """
    both = stored(links.union(links.select("b", "a")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    total = None
    while (now := roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        heard = both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("heard"))
        better = stored(heard.join(roots, "node").select("node", F.least("heard", "root").alias("root")))
        onward = better.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        roots = stored(better.join(onward, "root").select("node", F.col("onward").alias("root")))
    return roots


def _grouped(documents: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprinted rows, and each distinct fingerprint's component with its first document."""
    rows = stored(documents.select("doc_id", F.xxhash64("text").alias("content"), fingerprint(F.col("text"), shingle).alias("fingerprint")))
    # Rows without an id come after all others.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content"))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("first")))
    roots = components(linked_fingerprints(distinct.select("fingerprint"), distance))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")))
    return rows, rooted.select("fingerprint", "root").join(firsts, "root").drop("root")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group; null if no row of the group
    has an id. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows stay.
    """
    rows, groups = _grouped(documents, shingle, distance)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return rows.join(stored(groups), "fingerprint").select("doc_id", digits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, with all its columns.

    Of rows that repeat both id and text one stays.
    """
    _, groups = _grouped(documents, shingle, distance)
    chosen = stored(groups.select("first.doc_id", "first.content").distinct())
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    same = rows["doc_id"].eqNullSafe(chosen["doc_id"]) & (rows["content"] == chosen["content"])
    kept = rows.join(chosen, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "content"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(documents_of(spark, folder))
