"""The trie of all conversations: one node for every distinct run of first turns.

Conversations that begin alike share the nodes of their common turns, so the
trie shows what is said and trained on repeatedly. Turns become short ids, eight
of which stand in the columns of one row. A ROLLUP over these columns then
aggregates the conversations of every prefix at once. A longer conversation
goes on in further rows, each marked with the node that the row before it ends in.

A node is keyed by its depth and by sums of hashes of its turn ids and their places;
the key of a parent follows from the same row. The smallest conversation in a
node stands for it. Sums over subtrees are sums over conversations: each brings
the nodes that it stands for, and a second ROLLUP adds these up for every prefix.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
BLOCK = ["block", "key_a", "key_b"]
# Turns of a conversation are numbered in runs of this many turn numbers.
RUN = 1000
# Ids of conversations that end in one node are joined in runs of this many numbers.
ENDS = 4096


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, turn_id)``: turns in order from 1, nulls first, equal ones by their content.

    A turn id is a digest of role and text, followed by the text's length. The
    places of a very long conversation are found in runs of it, by adding up
    the sizes of the runs before.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.concat(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32), F.length(text).cast("string"))
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), turn_id.alias("turn_id"))
    turns = turns.withColumn("run", F.floor(F.col("turn") / RUN))
    runs = turns.groupBy("conv_id", "run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("conv_id").orderBy(F.col("run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("start", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("start > 0").drop("_n")
    within = F.row_number().over(Window.partitionBy("conv_id", "run").orderBy(F.col("turn").asc_nulls_first(), "turn_id"))
    return (turns.withColumn("within", within).join(starts, ["conv_id", "run"], "left")  # the first run has no start
            .select("conv_id", (F.col("within") + F.coalesce("start", F.lit(0))).alias("place"), "turn_id"))


def _blocks(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """Eight turns a row, with the key of the node before them; one row without turns for a conversation that has none."""
    slot = F.pmod(F.col("place") - 1, F.lit(WIDTH))
    rows = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / WIDTH).alias("block")).agg(
        *[F.max(F.when(slot == i, F.col("turn_id"))).alias(c) for i, c in enumerate(TURNS)])
    none = everyone.join(turns.where("place = 1"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("bigint").alias("block"), *[F.lit(None).cast("string").alias(c) for c in TURNS])
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    return rows.unionByName(none).select("*", *[F.coalesce(F.sum(_weight(seed, WIDTH)).over(before), zero).cast("decimal(38,0)").alias(c)
                                                for seed, c in enumerate(BLOCK[1:])])


def _weight(seed: int, size: int) -> Column:
    """The sum of the hashes of the first ``size`` turn ids of a block."""
    total = F.lit(0).cast("decimal(20,0)")
    for i, c in enumerate(TURNS[:size]):
        hashed = F.xxhash64(F.lit(seed), F.col("block") * WIDTH + i, c).cast("decimal(20,0)")
        total = (total + F.when(F.col(c).isNotNull(), hashed).otherwise(0)).cast("decimal(20,0)")
    return total


def _node(level: Column, shift: int = 0) -> Column:
    """The key of the node of the first ``level - shift`` turns of a block."""
    def key(size: int) -> Column:
        return F.struct((F.col("block") * WIDTH + size).alias("depth"), *[
            (F.col(k) + _weight(seed, size)).cast("decimal(38,0)").alias(c) for seed, (k, c) in enumerate(zip(BLOCK[1:], "ab"))])

    found = key(0)
    for size in range(1, WIDTH + 1):
        found = F.when(level == size + shift, key(size)).otherwise(found)
    return found


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the conversations of every prefix, with its ``level``: how many of the block's turns it has."""
    found = blocks.sparkSession.sql(
        f"SELECT {', '.join(BLOCK + TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates} FROM {{blocks}} "
        f"GROUP BY {', '.join(BLOCK)}, ROLLUP({', '.join(TURNS)})", blocks=blocks)
    # a shorter row also makes groups that end in a null; a later block without turns is the last node of the one before
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    return found.where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull())).withColumn("last", last)


def _digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the ids of all conversations that end in a node, in ascending order.

    A digest is computed in one go, so the ids are first joined to strings of bounded length, which then follow each other.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / ENDS).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    ordered = runs.select(F.to_json("node").alias("name"), "node", "run", "ids").repartition("name").sortWithinPartitions("name", "run")

    def run(batches):
        name, digest = None, None
        for batch in batches:
            done = []
            for following, ids in zip(batch.column("name").to_pylist(), batch.column("ids")):
                if following != name:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = following, hashlib.sha256(ids.as_py().encode())
                else:
                    digest.update(b"," + ids.as_py().encode())
            yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if name is not None:
            yield pa.RecordBatch.from_pydict({"name": [name], "ends_sha256": [digest.hexdigest()]})

    found = ordered.select("name", "ids").mapInArrow(run, "name string, ends_sha256 string")
    return found.select(F.from_json("name", "depth bigint, a decimal(38,0), b decimal(38,0)").alias("node"), "ends_sha256")


def trie(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """One row for every distinct run of first turns, the empty one included.

    ``turns`` has ``(conv_id, place, turn_id)`` as ``numbered_turns`` gives
    them and ``everyone`` the ``conv_id`` of all conversations, also of those
    without turns. Returned are ``conv_id``, the smallest in the node;
    ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``,
    nodes without children below it or itself; ``saved_tokens``, the
    characters that its subtree saves by storing a shared turn once; and
    ``ends_sha256``, a digest of the ids of conversations that end there.
    Without conversations there are no rows.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    blocks = scratch.write(_blocks(turns, everyone))
    level = F.col("level")
    counted = _prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = scratch.write(counted.select(
        _node(level).alias("node"), F.when(level > 0, _node(level, 1)).alias("parent"), "conv_id", "n_convs",
        (F.coalesce(F.substring("last", 33, 20).cast("bigint"), F.lit(0)) * (F.col("n_convs") - 1)).alias("saved")))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    family = scratch.write(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = family.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    below = family.where("parent IS NOT NULL")
    placed = join_counted(below, parents, "parent", below.count()).unionByName(
        family.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint")))

    # what each conversation brings: the nodes it stands for
    brought = family.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    under = _prefixes(blocks.join(brought, "conv_id", "left"), "sum(saved) AS all_saved, sum(leaves) AS n_leaves").select(
        _node(level).alias("node"), F.coalesce("all_saved", F.lit(0)).alias("all_saved"), F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"))
    # less the nodes above of the conversation that stands for this one
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    latest = blocks.groupBy("conv_id").agg(F.max_by(F.struct(*BLOCK, *TURNS), "block").alias("_last")).select("conv_id", "_last.*")
    size = sum(F.col(c).isNotNull().cast("int") for c in TURNS)
    ends = _digests(latest.select("conv_id", _node(size).alias("node")))
    empty = hashlib.sha256(b"").hexdigest()
    return (placed.withColumn("above", above).join(under, "node").join(ends, "node", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256")))


def branched(turns: DataFrame, everyone: DataFrame, head: Column, size: Column, most: int) -> DataFrame:
    """``turns`` with the first ``size`` turns of each conversation replaced by those of the conversation ``head``.

    ``size`` is at most ``most``. A head that is shorter gives all its turns, and an absent one none.
    """
    all_heads = everyone.select("conv_id", head.alias("head"), size.alias("size"))
    first = turns.where(F.col("place") <= most).select(F.col("conv_id").alias("head"), "place", "turn_id")
    taken = all_heads.join(first, "head").where("place <= size").select("conv_id", "place", "turn_id")
    # own turns move up where the head has fewer than ``size``
    lengths = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_n"))
    held = first.groupBy("head").agg(F.max("place").alias("held"))
    shifts = (all_heads.join(lengths, "conv_id").join(held, "head", "left")
              .select("conv_id", "_n", "size", F.least("size", F.coalesce("held", F.lit(0))).alias("held")))
    own = join_counted(turns, shifts, "conv_id", turns.count()).where("place > size")
    return taken.unionByName(own.select("conv_id", (F.col("place") - F.col("size") + F.col("held")).alias("place"), "turn_id"))
