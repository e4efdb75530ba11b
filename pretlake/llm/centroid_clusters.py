"""Clusters vectors around centroids, looking at most of them only in outline.

A vector approximation file keeps a few bits for each dimension of a vector: the
cell in which its component lies. For each centroid, a table tells how little
and how much a cell can add to the distance, so the cells of a vector bound its
distance to every centroid. The exact squared length of a vector is kept beside
them, which leaves only the product of vector and centroid open and makes the
bounds tight.

Centroids are sums over their vectors. From one round to the next these sums
change only by vectors that change sides, so full vectors are fetched only where
the bounds of several centroids overlap or the nearest one is another than
before. The first round and the final distances need every vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake.llm.common import written

#: Cells of a dimension: five bits.
CELLS = 32
#: Components up to this size keep all distances exact in floating point.
_MOST = 1 << 21


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one on a tie, and the squared distance to it."""
    own, others = vectors.astype(np.float64), centroids.astype(np.float64)
    distances = (own**2).sum(axis=1)[:, None] - 2 * own @ others.T + (others**2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(own)), nearest].astype(np.int64)


class _Outline:
    """Cells of vectors, and what they tell about distances."""

    def __init__(self, cuts: np.ndarray, least: np.ndarray, most: np.ndarray):
        """``cuts`` holds the largest component of every cell but the last, for each dimension."""
        self.cuts = cuts
        self.low = np.column_stack([least, np.minimum(cuts + 1, most[:, None])])
        self.high = np.column_stack([cuts, most])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, own, "left") for cuts, own in zip(self.cuts, vectors.T, strict=True)], axis=1).astype(np.uint8)

    def candidates(self, cells: np.ndarray, lengths: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For each vector, which centroids may be the nearest."""
        length = (centroids**2).sum(axis=1)
        least, most = np.tile(length, (len(cells), 1)), np.tile(length, (len(cells), 1))
        least += lengths[:, None]
        most += lengths[:, None]
        for own, low, high, at in zip(cells.T, self.low, self.high, centroids.T, strict=True):
            ends = np.stack([-2 * np.outer(low, at), -2 * np.outer(high, at)])
            least += ends.min(axis=0)[own]
            most += ends.max(axis=0)[own]
        return least <= most.min(axis=1, keepdims=True)


def _outlined(outline: _Outline, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            cells = pa.array([row.tobytes() for row in outline.cells(vectors)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells, pa.array((vectors**2).sum(axis=1))], [*batch.schema.names, "cells", "length"])

    return outlined


def _to_fetch(outline: _Outline, before: np.ndarray, now: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows whose nearest centroid the outline leaves open, or shows to have changed."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            old, new = (outline.candidates(cells, batch["length"].to_numpy(), c) for c in (before, now))
            same = (old.sum(axis=1) == 1) & (new.sum(axis=1) == 1) & (old.argmax(axis=1) == new.argmax(axis=1))
            yield pa.RecordBatch.from_arrays([batch["row"].filter(pa.array(~same))], ["row"])

    return chosen


def _moved_sums(dimensions: int, before: np.ndarray | None, now: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the vectors of a task add to number and sum of each centroid's vectors, less what they added before."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(now), dimensions + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            counted = np.column_stack([np.ones(len(vectors), np.int64), vectors])
            np.add.at(total, _nearest(vectors, now)[0], counted)
            if before is not None:
                np.subtract.at(total, _nearest(vectors, before)[0], counted)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(now)), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "sums"])

    return summed


def _assigned(dimensions: int, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = _nearest(_matrix(batch["vector"], dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assigned


def _whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Usable vectors in whole numbers, each with a row number of its own."""
    usable = F.coalesce((F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.where(usable).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return kept.withColumn("row", F.monotonically_increasing_id())


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector with its squared distance, and the centroids.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``cluster`` and
    ``distance``. Components are multiplied by ``scale`` and rounded down.
    Vectors of another length, or with a null, infinite or undefined component,
    are left out. Centroids start as the vectors whose ids have the smallest
    digests, fewer than ``clusters`` if there are fewer vectors. Repeated rows
    count as often as they occur. A component above 2^21 in whole numbers stops
    the job, since distances would no longer be exact.
    """
    table = written(_whole_vectors(vectors, dimensions, scale))
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = table.orderBy(digest, "vector").limit(clusters).select("vector").collect()
    if not first:
        return table.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, dimensions), np.int64)
    centroids = np.array([r.vector for r in first], np.int64)
    places = [F.get("vector", n) for n in range(dimensions)]
    shares = [n / CELLS for n in range(1, CELLS)]
    spread = table.agg(*(F.array(F.min(p), F.max(p)) for p in places), *(F.approx_percentile(p, shares, 1000) for p in places)).first()
    least, most = np.array(spread[:dimensions], np.int64).T
    if max(-least.min(), most.max()) > _MOST:
        raise ValueError(f"vector components reach {max(-least.min(), most.max())} after scaling, above {_MOST}")
    outline = _Outline(np.array(spread[dimensions:], np.int64), least, most)
    table = written(table.mapInArrow(_outlined(outline, dimensions), "vec_id long, vector array<long>, row long, cells binary, length long"))

    sums, before = np.zeros((len(centroids), dimensions + 1), np.int64), None
    for _ in range(rounds):
        fetched = table.select("vector")
        if before is not None:
            rows = table.select("row", "cells", "length").mapInArrow(_to_fetch(outline, before, centroids), "row long")
            fetched = table.select("row", "vector").join(rows, "row").select("vector")
        moved = fetched.mapInArrow(_moved_sums(dimensions, before, centroids), "cluster int, sums array<long>")
        for r in moved.groupBy("cluster").agg(F.array(*(F.sum(F.get("sums", n)) for n in range(dimensions + 1))).alias("sums")).collect():
            sums[r.cluster] += np.array(r.sums, np.int64)
        before, filled = centroids, sums[:, 0] > 0
        centroids = np.where(filled[:, None], sums[:, 1:] // np.maximum(sums[:, :1], 1), before)
    return table.select("vec_id", "vector").mapInArrow(_assigned(dimensions, centroids), "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, how closely its cluster and all clusters fit, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    found = written(found)
    fits = {r.cluster: r.fit for r in found.groupBy("cluster").agg(F.sum("distance").alias("fit")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = F.get(F.array(*(F.struct(F.lit(fits.get(k, 0)).cast("long").alias("fit"), F.lit(d).alias("digest")) for k, d in enumerate(digests))), F.col("cluster"))
    if not digests:
        own = F.struct(F.lit(0).cast("long").alias("fit"), F.lit("").alias("digest"))
    return found.select(
        "vec_id", "cluster", "distance", own["fit"].alias("cluster_inertia"), F.lit(sum(fits.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256")
    )
