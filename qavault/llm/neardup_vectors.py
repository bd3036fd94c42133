"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is rotated at random once and stored as the signs of its
components, one bit each, with one correction factor: how well the signs stand
for the vector. From a stored code and another vector follows an unbiased
estimate of their cosine and a bound on its error, and only pairs that the bound
cannot rule out are computed exactly.

Pairs meet in buckets: vectors that agree in the signs along a few random
directions. There are as many sets of directions as it takes for a pair at the
threshold to meet with the chance ``recall``. A pair that meets in several
buckets counts in the first alone. Large buckets are cut into chunks and every
two chunks compared by a task of their own, and no pair leaves its task: a task
returns link counts and one link per vector that joins its group. Equal vectors
are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.llm.vectors import matrix, one_length, usable
from qavault.operators.graph import connected_components
from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

SEED = 20240229
# Error bounds of the estimate, in standard deviations.
CONFIDENCE = 4.0
# Estimates are made in single precision, which is off by less than this.
ROUNDING = 1e-4
# Vectors of a bucket that one task compares with as many others.
CHUNK_ROWS = 2048
# Vectors of different directions that share a bucket, about.
BUCKET_ROWS = 512
# Pairs whose cosines are computed at once.
PAIRS_AT_ONCE = 1 << 16


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of rotated unit vectors, 8 to a byte, and their correction factors: the cosine of each with its signs."""
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def may_reach(code: np.ndarray, factor: np.ndarray, rotated: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of a coded and a rotated vector may have a cosine of ``threshold``, by estimate and error bound."""
    size = rotated.shape[1]
    signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, size - 1)) + ROUNDING
    least = (threshold - error) * factor * math.sqrt(size)
    return signs @ rotated.astype(np.float32).T >= least[:, None]


def plan_buckets(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """How many signs name a bucket, and how many sets of buckets there are, for so many vectors."""
    signs = max(1, math.ceil(math.log2(max(2, rows / BUCKET_ROWS))))
    meet = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1)


def _keys(units: np.ndarray, signs: int, tables: int) -> np.ndarray:
    rng = np.random.default_rng(SEED + 1)
    power = 1 << np.arange(signs, dtype=np.int64)
    return np.stack([(units @ rng.standard_normal((units.shape[1], signs)) >= 0) @ power for _ in range(tables)], axis=1)


def compare(units: np.ndarray, code: np.ndarray, factor: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray, apart: bool,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a task the first of its linked group, and how many others it is linked to.

    ``apart``: only pairs of two different sides count. Pairs that share a
    bucket of an earlier table than ``table`` are left to that one.
    """
    left, right = (np.flatnonzero(side == s) for s in (0, 1)) if apart else (np.arange(len(units)),) * 2
    a, b = np.nonzero(may_reach(code[left], factor[left], units[right] @ rotation(units.shape[1]).T, threshold))
    a, b = left[a], right[b]
    if not apart:
        a, b = a[a < b], b[a < b]
    near = np.zeros(len(a), bool)
    for i in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]
        near[i:i + PAIRS_AT_ONCE] = (((units[x] * units[y]).sum(axis=1) >= threshold)
                                     & ~(keys[x, :table] == keys[y, :table]).any(axis=1))
    a, b = a[near], b[near]
    links = np.bincount(a, copies[b], len(units)) + np.bincount(b, copies[a], len(units))
    first = np.arange(len(units))
    while True:
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        np.minimum.at(lower, b, first[a])
        lower = lower[lower]
        if (lower == first).all():
            return first, links.astype(np.int64)
        first = lower


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Rows are linked at a cosine of ``threshold`` or more, computed in double
    precision. ``n_links`` counts the other rows linked to this one,
    ``component_id`` is the smallest ``vec_id`` reachable by links and ``kept``
    marks that row. Null, empty and zero vectors and those with a null or
    non-finite component link with nothing. Rows that repeat a ``vec_id`` count
    each; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    v = F.col("embedding").cast("array<double>")
    real = usable(v) & F.exists(v, lambda x: x != 0)
    rows = scratch.write(vectors.select(F.col("vec_id").cast("bigint"), F.when(real, v).alias("v"))
                         .withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v"))))
    used = rows.where("v is not null")
    one_length(used, "v")
    distinct = scratch.write(used.groupBy("id").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                                    F.min("v").alias("v")))
    signs, tables = plan_buckets(distinct.count(), threshold, recall)

    def keyed(batches):
        for batch in batches:
            x = matrix(batch.column("v"))
            if len(x):
                x = x / np.abs(x).max(axis=1, keepdims=True)
                units = x / np.linalg.norm(x, axis=1, keepdims=True)
                keys = _keys(units, signs, tables)
                code, factor = codes(units @ rotation(units.shape[1]).T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("copies"), pa.array([u.tobytes() for u in units], pa.binary()),
                     pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                    names=["id", "copies", "unit", "code", "factor", "keys"])

    units = scratch.write(distinct.select("id", "copies", "v").mapInArrow(
        keyed, "id bigint, copies bigint, unit binary, code binary, factor double, keys array<bigint>"))
    in_buckets = units.select("*", F.posexplode("keys").alias("tab", "bucket"))
    large = (in_buckets.groupBy("tab", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK_ROWS)
             .select("tab", "bucket", F.ceil(F.col("n") / CHUNK_ROWS).cast("int").alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1))
    tasks = (in_buckets.join(large, ["tab", "bucket"], "left").withColumn("own", F.pmod(F.xxhash64("id"), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .select("id", "copies", "unit", "code", "factor", "keys", "tab", "bucket", F.least("own", "other").alias("lo"),
                     F.greatest("own", "other").alias("hi"), (F.col("own") > F.col("other")).cast("int").alias("side")))

    def linked(table: pa.Table) -> pa.Table:
        ids, task = table.column("id").to_numpy(), table.slice(0, 1).select(["tab", "lo", "hi"]).to_pylist()[0]
        units, code = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind).reshape(len(ids), -1)
                       for c, kind in (("unit", np.float64), ("code", np.uint8)))
        factor, copies, side = (table.column(c).to_numpy() for c in ("factor", "copies", "side"))
        first, links = compare(units, code, factor, copies, np.array(table.column("keys").to_pylist()), task["tab"],
                               side, task["lo"] != task["hi"], threshold)
        some = np.flatnonzero(links)
        return pa.table({"src": ids[some], "dst": ids[first[some]], "links": links[some]})

    links = scratch.write(tasks.groupBy("tab", "bucket", "lo", "hi").applyInArrow(linked, "src bigint, dst bigint, links bigint"))
    groups = connected_components(distinct.select(F.col("id").alias("vertex")), links)
    members = scratch.write(distinct.drop("v").join(groups.withColumnRenamed("vertex", "id"), "id")
                            .join(links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links")), "id", "left"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("_n"))
    named = scratch.write(join_counted(members, smallest, "component", members.count())
                          .select("id", "component_id", F.col("copies").alias("_n"),
                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    pairs = rows.select("vec_id", "id")
    alone = pairs.where("id is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = join_counted(pairs.where("id is not null"), named, "id", rows.count()).select("vec_id", "n_links", "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
