"""Existence joins between child rows and the keys of their parent table.

Links keep a child row only when its foreign key names an existing parent.
That is a ``left_semi`` join on plain integers: the right side needs no
de-duplication (a semi join never multiplies rows), and no hash is computed
before the join.

Foreign keys are skewed: a popular post gathers a tenth or more of all votes
and the built-in community account owns every wiki post. A shuffled semi join
sends every row of such a key to one task. ``keep_existing`` therefore splits
the work: keys holding at least ``hot_share`` of the child rows are counted
first (there can be at most ``1 / hot_share`` of them, so that set is small
by construction and safe to broadcast); rows with a hot key are checked
against that broadcast set without any shuffle, and the remaining rows take
the ordinary shuffled semi join, whose partitions no longer hold a hot key.
Every row goes down exactly one of the two paths, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the child rows.
DEFAULT_HOT_SHARE = 0.01
# Below this many child rows even a key holding every row fits one task, so
# the search is skipped.
DEFAULT_MIN_ROWS = 1_000_000
# Rows per byte of a scan are not known before it runs; inputs the planner
# estimates below this size are treated as small without counting them.
SMALL_INPUT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None if unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def row_count_if_large(df: DataFrame, min_rows: int) -> int:
    """``df``'s row count when it may hold ``min_rows`` rows or more, else 0.

    Inputs whose estimated size is below ``SMALL_INPUT_BYTES`` are not
    counted (and only matter when ``min_rows`` is above 0).
    """
    if min_rows > 0:
        size = estimated_bytes(df)
        if size is not None and size < SMALL_INPUT_BYTES:
            return 0
    return df.count()


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE,
             total: int | None = None) -> DataFrame:
    """Keys of ``df[key]`` that hold at least ``hot_share`` of its rows.

    An exact count per key, aggregated map-side first, so its shuffle carries
    one row per distinct key and task. The result has at most
    ``1 / hot_share`` rows whatever the data. ``total`` is the row count of
    ``df`` if known (a Parquet scan answers it from file metadata).
    """
    if total is None:
        total = df.count()
    threshold = max(2, int(hot_share * total))
    return (df.select(key).where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold)
            .select(key))


def keep_existing(df: DataFrame, key: str, parent: DataFrame, parent_key: str,
                  hot: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some ``parent[parent_key]``.

    ``hot`` optionally names keys to handle by broadcast (see module notes);
    pass ``hot_keys(df, key)`` for skewed inputs. A null key never matches.
    """
    keys = parent.select(F.col(parent_key).alias(key))
    if hot is None:
        return df.join(keys, key, "left_semi")
    hot = hot.select(F.col(hot.columns[0]).alias(key))
    # The hot set is bounded by 1 / hot_share rows, so broadcasting it and
    # its matching parents is safe however large the tables grow.
    hot_existing = F.broadcast(keys.join(F.broadcast(hot), key, "left_semi"))
    marked = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_rows = marked.where(F.col("_hot")).drop("_hot").join(hot_existing, key, "left_semi")
    cold_rows = (marked.where(F.col("_hot").isNull()).drop("_hot")
                 .join(keys.join(F.broadcast(hot), key, "left_anti"), key, "left_semi"))
    return hot_rows.unionByName(cold_rows).select(*df.columns)


def join_counted(df: DataFrame, lookup: DataFrame, key: str, total: int,
                 hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Inner join of ``df`` with ``lookup``, which has one row per ``key``, without skew.

    The column ``_n`` of ``lookup`` counts the rows of ``df`` per key and
    ``total`` all of them. Keys with over ``hot_share`` of the rows, at most
    ``1 / hot_share``, are joined by broadcast and the rest by shuffle. Both
    sides are read twice, so they should be tables or cheap to compute.
    """
    hot_at = max(1.0, hot_share * total)
    values = [c for c in lookup.columns if c not in (key, "_n")]
    hot = lookup.where(F.col("_n") > hot_at).select(key, F.struct(*values).alias("_hot"))
    marked = df.join(F.broadcast(hot), key, "left")
    found = marked.where(F.col("_hot").isNotNull()).select(*df.columns, "_hot.*")
    rest = marked.where(F.col("_hot").isNull()).drop("_hot").join(lookup.where(F.col("_n") <= hot_at).drop("_n"), key)
    return found.unionByName(rest.select(*df.columns, *values))
