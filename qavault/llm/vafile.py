"""Exact search for the vectors with the highest inner product, by vector-approximation files.

Vectors are whole numbers. They are dealt into blocks, and each block keeps two
copies: every component cut to a small cell, and the exact values. A search
first scans the cells, which bound each inner product from both sides, and then
reads exact vectors in the order of their bounds until the k-th best score found
is above every bound that is left. Blocks answer on their own; the best of their
answers are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from qavault.llm.vectors import one_length, usable

BLOCK_ROWS = 16384
QUERY_ROWS = 1024
CELL_BITS = 8
# Exact vectors read between two looks at the bounds.
READ_AT_ONCE = 64
BLOCK_SCHEMA = "block int, rows int, ids binary, cells binary, width bigint, low bigint, exact binary"


def _pack(table: pa.Table) -> pa.Table:
    """One row for a group of vectors: their ids, cells and exact components."""
    ids = table.column("vec_id").to_numpy()
    exact = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    low = int(exact.min())
    width = max(1, -(-(int(exact.max()) - low + 1) >> CELL_BITS))
    cells = ((exact - low) // width).astype(np.uint8)
    return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int32()), "rows": pa.array([len(ids)], pa.int32()),
                     "ids": [ids.tobytes()], "cells": [cells.tobytes()], "width": [width], "low": [low], "exact": [exact.tobytes()]})


def _packed(vectors: DataFrame, rows: int, count: int) -> DataFrame:
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // rows)))).cast("int"))
    return dealt.groupBy("block").applyInArrow(_pack, BLOCK_SCHEMA)


def search_block(ids: np.ndarray, cells: np.ndarray, width: int, low: int, exact: np.ndarray,
                 query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, score)``: the ``k`` best vectors of one block for each query."""
    # every component lies within (width - 1) / 2 of the middle of its cell
    middles = cells.astype(np.float64) * width + (low + (width - 1) / 2)
    about = queries.astype(np.float64) @ middles.T
    slack = np.abs(queries).sum(axis=1) * (width - 1) / 2 + 1
    found = []
    for q, (own, near, off) in enumerate(zip(query_ids.tolist(), about, slack)):
        near[ids == own] = -np.inf
        if len(near) > k:
            kth = np.partition(near, len(near) - k)[-k]
            order = np.flatnonzero(near + off >= kth - off)
        else:
            order = np.arange(len(near))
        order = order[near[order] > -np.inf]
        order = order[np.argsort(-near[order], kind="stable")]
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for i in range(0, len(order), READ_AT_ONCE):
            if len(best) == k and best[-1] > near[order[i]] + off:
                break  # nothing left can reach the k-th score
            read = order[i:i + READ_AT_ONCE]
            best_ids = np.concatenate([best_ids, ids[read]])
            best = np.concatenate([best, exact[read] @ queries[q]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += [(own, v, s) for v, s in zip(best_ids.tolist(), best.tolist())]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "v") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and whole-number components below 2**24 in
    ``vector``; rows where ``is_query`` holds are the queries. Ties go to the
    smaller ``vec_id``, and a query does not find rows with its own id. Null
    and empty vectors and those with null components take no part. Rows that
    repeat a ``vec_id`` are candidates each; as queries the smallest of their
    vectors counts. Fewer than ``k`` candidates are all returned.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col(vector).cast("array<bigint>").alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    one_length(rows, "v")
    queries = rows.where("q").groupBy("vec_id").agg(F.min("v").alias("v"))
    n = rows.count()
    blocks = _packed(rows.drop("q"), BLOCK_ROWS, n)
    asked = (_packed(queries, QUERY_ROWS, queries.count()).select(F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, -(-n // BLOCK_ROWS) - 1))))))

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                part = {c: np.frombuffer(r[c], t) for c, t in (("ids", np.int64), ("cells", np.uint8), ("exact", np.int64),
                                                               ("query_ids", np.int64), ("queries", np.int64))}
                size = r["rows"]
                found = search_block(part["ids"], part["cells"].reshape(size, -1), r["width"], r["low"],
                                     part["exact"].reshape(size, -1), part["query_ids"],
                                     part["queries"].reshape(len(part["query_ids"]), -1), k)
                a = np.array(found, np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(a[:, i]) for i in range(3)], names=["query_id", "vec_id", "score"])

    each = blocks.join(asked, "block").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
