"""K-means over integer vectors, exact in every step, that skips vectors whose cluster can't have changed.

A vector is compared with all centroids once; its distances to the nearest and
to the second nearest are kept with the number of that round. All earlier
centroids are kept too. In a later round the first distance can have grown, and
the second shrunk, by no more than the length of the way from a centroid of
that round to the present one, in a straight line whatever detours it took. If the nearest
must still be the nearest, the vector is left alone; all others are compared anew.

Vectors lie in blocks of rows. A round reads the blocks, assigns their vectors
and writes them with the sums of each cluster, which alone are then gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.sources.store import Scratch

BLOCK_ROWS = 8192
# Distances between components below this are exact in floating point; larger ones are computed in integers.
FLOAT_EXACT = 1 << 21
# Squared distances between vectors of components below this fit 64 bits for up to 128 components.
LARGEST = 1 << 27
# Bounds are computed in doubles: they must differ by more than their rounding errors.
SLACK = 1e-6
BLOCKS = "ids array<bigint>, vectors binary, width int, state binary, sums binary"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all integer vectors to all centroids."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < FLOAT_EXACT:
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


class Bounds:
    """For every vector of a block: its cluster, when it was last compared, and its two smallest distances then."""

    FIELDS = np.dtype([("cluster", "<i4"), ("round", "<i4"), ("nearest", "<f8"), ("second", "<f8")])

    def __init__(self, state: np.ndarray):
        self.state = state

    def assign(self, vectors: np.ndarray, history: list[np.ndarray]) -> int:
        """Find every vector's nearest centroid of the last round of ``history``; returns how many were compared."""
        state, now = self.state, len(history) - 1
        unsure = state["round"] < 0
        for then in np.unique(state["round"][~unsure]):
            at = np.flatnonzero(state["round"] == then)
            moved = np.sqrt(((history[now] - history[then]).astype(np.float64) ** 2).sum(1))
            # how far any centroid but the vector's own came at most
            first, *rest = np.argsort(-moved, kind="stable")
            others = np.full(len(moved), moved[first])
            others[first] = moved[rest[0]] if rest else 0.0
            own = state["cluster"][at]
            far, near = state["nearest"][at] + moved[own], state["second"][at] - others[own]
            unsure[at] = ~(far * (1 + SLACK) + SLACK < near)
        at = np.flatnonzero(unsure)
        if len(at):
            distances = squared_distances(vectors[at], history[now])
            cluster = distances.argmin(1)  # the first of equal ones
            rows = np.arange(len(at))
            nearest = distances[rows, cluster]
            if distances.shape[1] > 1:
                distances[rows, cluster] = np.iinfo(np.int64).max
                second = np.sqrt(distances.min(1).astype(np.float64))
            else:
                second = np.full(len(at), np.inf)
            for name, values in (("cluster", cluster), ("round", now), ("nearest", np.sqrt(nearest.astype(np.float64))), ("second", second)):
                state[name][at] = values
        return len(at)


def _read(row: dict) -> tuple[np.ndarray, Bounds]:
    vectors = np.frombuffer(row["vectors"], f"<i{row['width']}").reshape(len(row["ids"]), -1).astype(np.int64)
    return vectors, Bounds(np.frombuffer(row["state"], Bounds.FIELDS).copy())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Pack ``(vec_id, v)`` into blocks, components in as few bytes as they need."""
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                v = part.column("v").flatten().to_numpy().reshape(len(part), dimensions)
                if np.abs(v).max(initial=0) >= LARGEST:
                    raise ValueError(f"vector components must be below {LARGEST}")
                width = 2 if np.abs(v).max(initial=0) < 1 << 15 else 4
                state = np.zeros(len(part), Bounds.FIELDS)
                state["round"] = -1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([v.astype(f"<i{width}").tobytes()], pa.binary()),
                     pa.array([width], pa.int32()), pa.array([state.tobytes()], pa.binary()), pa.array([b""], pa.binary())],
                    names=["ids", "vectors", "width", "state", "sums"])

    return vectors.select("vec_id", "v").mapInArrow(run, BLOCKS)


def _assigned(blocks: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The blocks with every vector in the cluster of its nearest centroid, and the size and sum of each cluster."""
    def run(batches):
        for row in _rows(batches):
            vectors, bounds = _read(row)
            bounds.assign(vectors, history)
            order = np.argsort(bounds.state["cluster"], kind="stable")
            found, starts = np.unique(bounds.state["cluster"][order], return_index=True)
            sums = np.zeros((len(history[-1]), vectors.shape[1] + 1), np.int64)
            sums[found, 0] = np.diff([*starts, len(order)])
            sums[found, 1:] = np.add.reduceat(vectors[order], starts)
            row |= {"state": bounds.state.tobytes(), "sums": sums.tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("width", pa.int32()),
                                                               ("state", pa.binary()), ("sums", pa.binary())]))

    return blocks.mapInArrow(run, BLOCKS)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the exact floor of its vectors' mean; those without vectors stay."""
    k, width = len(centroids), centroids.shape[1] + 1

    def add(batches):
        total = np.zeros(k * width, np.int64)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * width)), pa.array(total)], names=["at", "value"])

    found = blocks.select("sums").mapInArrow(add, "at bigint, value bigint").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(k * width, np.int64)
    for r in found.collect():  # one number per component of a centroid
        total[r["at"]] = r.value
    total = total.reshape(k, width)
    return np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)


def cluster(vectors: DataFrame, first: Column, k: int, rounds: int, dimensions: int) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``v``, ``dimensions`` integers without null.
    The ``k`` rows first in the order of ``first`` are the first centroids;
    equal ones are ordered by ``vec_id`` and ``v``, nulls last. There are fewer
    clusters if there are fewer rows, and no rows for none. Each round assigns all
    vectors, ties to the smaller cluster number, and moves the centroids; then
    the vectors are assigned once more. ``distance`` is squared, and inertia its
    sum. Components from 2^27 on fail the job.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "kmeans")
    start = vectors.orderBy(first.asc_nulls_last(), F.col("vec_id").asc_nulls_last(), "v").limit(k).select("v").collect()
    history = [np.array([r.v for r in start], np.int64).reshape(len(start), dimensions)]
    schema = "vec_id bigint, cluster int, distance bigint"
    if not start:
        return spark.createDataFrame([], schema + ", cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    blocks = scratch.write(_blocks(vectors, dimensions))
    for _ in range(rounds):
        following = scratch.write(_assigned(blocks, history))
        scratch.release(blocks)
        blocks = following
        history.append(_moved(blocks, history[-1]))

    def finish(batches):
        for row in _rows(batches):
            found, bounds = _read(row)
            bounds.assign(found, history)
            own = bounds.state["cluster"]
            distance = ((found - history[-1][own]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(own), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    placed = scratch.write(blocks.mapInArrow(finish, schema))
    scratch.release(blocks)
    names = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(history[-1])]
    # both have at most k rows
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(F.broadcast(placed.agg(F.sum("distance").alias("inertia"))))
    clusters = inertia.join(F.broadcast(spark.createDataFrame(names, "cluster int, centroid_sha256 string")), "cluster")
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
