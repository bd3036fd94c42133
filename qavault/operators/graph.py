"""Iterative graph algorithms over edge DataFrames: components and PageRank.

Both run as a loop of joins and aggregations over DataFrames. Each round's
result is written as a Parquet table under the session's shared checkpoint
folder and read back, which cuts the lineage (the plan does not grow with the
number of rounds), computes each round once, and lets a round survive lost
executors without recomputing earlier rounds.

Post links are skewed: a popular post is the end of many links. Propagating
labels or ranks joins every edge with its source vertex, so hot vertices
(those holding at least ``hot_share`` of all edges; there can be at most
``1 / hot_share`` of them) are joined by broadcast, and only the remaining
edges are shuffled. Aggregations per vertex are partial (map-side), so hot
targets cost one row per task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.operators.joins import DEFAULT_HOT_SHARE, DEFAULT_MIN_ROWS, hot_keys, join_counted, row_count_if_large
from qavault.sources.store import Scratch


def _split_lookup(edges: DataFrame, key: str, lookup: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Inner join of ``edges`` with ``lookup`` (unique on ``key``), hot keys by broadcast."""
    if hot is None:
        return edges.join(lookup, key)
    hot = hot.select(F.col(hot.columns[0]).alias(key))
    hot_lookup = F.broadcast(lookup.join(F.broadcast(hot), key, "left_semi"))
    marked = edges.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_part = marked.where(F.col("_hot")).drop("_hot").join(hot_lookup, key)
    cold_part = (marked.where(F.col("_hot").isNull()).drop("_hot")
                 .join(lookup.join(F.broadcast(hot), key, "left_anti"), key))
    return hot_part.unionByName(cold_part)


def _hot_sources(edges: DataFrame, hot_share: float | None, min_rows: int,
                 scratch: Scratch) -> DataFrame | None:
    if not hot_share:
        return None
    total = row_count_if_large(edges, min_rows)
    if total == 0 or total < min_rows:
        return None
    return scratch.write(hot_keys(edges, "src", hot_share, total=total))


def _forest(batches):
    """Replace the edges of one partition by a star per component found within it."""
    parent: dict[int, int] = {}

    def root(v: int) -> int:
        top = v
        while (up := parent.get(top, top)) != top:
            top = up
        while v != top:
            parent[v], v = top, parent.get(v, v)
        return top

    for batch in batches:
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(v, root(v)) for v in parent]
    for i in range(0, len(rows), 1 << 16):
        part = rows[i:i + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in part], pa.int64()),
                                          pa.array([r[1] for r in part], pa.int64())], names=["src", "dst"])


def _stars(edges: DataFrame, total: int, smaller: bool, hot_share: float) -> DataFrame:
    """One star step: every vertex hands its smallest neighbour to its other neighbours.

    With ``smaller`` a vertex passes it on to its smaller neighbours and to
    itself, otherwise to its larger ones. ``edges`` point from the larger to
    the smaller vertex, and so does the result.
    """
    around = edges if smaller else edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = around.groupBy("src").agg(F.min("dst").alias("_least"), F.count(F.lit(1)).alias("_n"))
    known = join_counted(around, least, "src", total, hot_share)
    root = F.least("src", "_least")
    if smaller:
        # (src, least) follows from the pair whose dst is the least: it becomes that edge
        end = F.when(F.col("dst") == F.col("_least"), F.col("src")).otherwise(F.col("dst"))
        return known.select(end.alias("src"), root.alias("dst")).where("src <> dst").distinct()
    return known.where("dst > src").select(F.col("dst").alias("src"), root.alias("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``(vertex, component)``: the smallest vertex id reachable from each vertex.

    ``vertices`` has a bigint column ``vertex``; ``edges`` has ``src`` and
    ``dst`` (direction, repetition, self-links and null ends add nothing).

    Each partition first reduces its own edges to one star per component.
    Then star steps alternate: every vertex links its larger neighbours, then
    its smaller ones, to the smallest vertex it knows. Both keep components
    as they are and flatten any graph, long chains included, in a number of
    rounds that grows with the square of the logarithm of its size, so no
    limit on rounds is needed; they end when a round changes nothing.
    Vertices holding ``hot_share`` of the edge ends are looked up by broadcast.
    """
    scratch = Scratch(vertices.sparkSession, "components")
    pairs = edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")).where("src <> dst")

    def settle(df: DataFrame):
        out = scratch.write(df)
        return out, tuple(out.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    stars, state = settle(pairs.mapInArrow(_forest, "src bigint, dst bigint").distinct())
    while state[0]:
        larger = _stars(stars, state[0], smaller=False, hot_share=hot_share)
        flatter, now = settle(_stars(larger, state[0], smaller=True, hot_share=hot_share))
        scratch.release(stars)
        stars = flatter
        if now == state:
            break
        state = now
    ends = vertices.select("vertex").distinct()
    return (ends.join(stars.withColumnRenamed("src", "vertex"), "vertex", "left")
            .select("vertex", F.coalesce("dst", "vertex").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_rounds: int = 500, check_every: int = 5,
             hot_share: float | None = DEFAULT_HOT_SHARE, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """``(vertex, rank)``: the PageRank fixed point with uniform teleport.

    ``r(v) = (1-d)/N + d * (sum over u->v of r(u)/outdeg(u) + D/N)`` where ``D``
    is the rank held by vertices without out-edges. ``edges`` must be distinct
    ordered pairs without self-loops.

    Every vertex also has a zero-weight edge to itself, so one join and one
    aggregation per round produce all new ranks; the dangling mass ``D`` of
    the new ranks is a single number carried to the next round. Every
    ``check_every`` rounds the ranks are compared with those of
    ``check_every`` rounds before, and iteration stops when no rank moved by
    more than ``tol`` relative to itself (the remaining error is then of the
    same order).
    """
    scratch = Scratch(vertices.sparkSession, "pagerank")
    v = scratch.write(vertices.select("vertex").distinct())
    n = v.count()
    if n == 0:
        return v.select("vertex", F.lit(None).cast("double").alias("rank")).where(F.lit(False))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    flags = (v.join(out.select(F.col("src").alias("vertex"), F.lit(False).alias("_nd")), "vertex", "left")
             .select("vertex", F.col("_nd").isNull().alias("_dangling")))
    weighted = scratch.write(
        edges.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w"))
        .unionByName(v.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst"), F.lit(0.0).alias("_w")))
        .join(flags.select(F.col("vertex").alias("dst"), F.col("_dangling").alias("_dst_dangling")), "dst"))
    hot = _hot_sources(weighted, hot_share, min_rows, scratch)
    ranks = scratch.write(flags.select("vertex", "_dangling", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where("_dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n
    previous = ranks
    for i in range(1, max_rounds + 1):
        contrib = _split_lookup(weighted, "src", ranks.select(F.col("vertex").alias("src"), "rank"), hot)
        nxt = scratch.write(
            contrib.groupBy(F.col("dst").alias("vertex"))
            .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in"), F.first("_dst_dangling").alias("_dangling"))
            .select("vertex", "_dangling",
                    (F.lit(base) + F.lit(damping) * (F.col("_in") + F.lit(dangling / n))).alias("rank")))
        dangling = nxt.where("_dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        if ranks is not previous:
            scratch.release(ranks)
        ranks = nxt
        if i % check_every == 0:
            moved = (ranks.join(previous.select("vertex", F.col("rank").alias("_prev")), "vertex")
                     .agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("_m"))
                     .first()[0])
            scratch.release(previous)
            previous = ranks
            if moved is not None and moved <= tol:
                return ranks.select("vertex", "rank")
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
