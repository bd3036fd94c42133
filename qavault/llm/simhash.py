"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two texts that share most word shingles differ in
few of them. Pairs within ``max_bits`` are found without comparing all pairs:
cut both fingerprints into segments, and one segment differs in at most
``max_bits // segments`` bits. Every fingerprint is therefore indexed once per
segment, looks up the small Hamming ball around each of its own segments, and
the full distance is verified on every match. All of that runs over distinct
fingerprints, so exact copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.llm.columns import map_slices, words
from qavault.operators.graph import connected_components
from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
# Shingle hashes whose bits are unpacked at once, 64 bytes each.
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A bit is 1 if it is set in over half of the hashes of all word shingles,
    repeats included. A text with fewer words than ``shingle`` is one shingle.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(found) > shingle:
        starts, ends = starts[:len(found) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def row_key() -> Column:
    """A number for a row's ``doc_id`` and ``text`` that is never null, so that it tells rows without an id apart."""
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, doc, fp)`` for every row of ``docs``, which has ``doc_id`` and ``text``; ``doc`` is its ``row_key``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), pa.array(fps, pa.int64())], names=["doc_id", "doc", "fp"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), row_key().alias("doc"), "text"), run, "doc_id bigint, doc bigint, fp bigint")


def close_pairs(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(src, dst)``: pairs of distinct fingerprints of ``fps`` that differ in at most ``max_bits`` bits."""
    radius = max_bits // SEGMENTS
    ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]
    mask = (1 << SEGMENT_BITS) - 1
    cut = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("fp", s * SEGMENT_BITS).bitwiseAND(F.lit(mask)).alias("value"))
        for s in range(SEGMENTS)])).alias("_s")).select("fp", "_s.*")
    table = cut.select("segment", "value", F.col("fp").alias("dst"))
    probes = cut.select(F.col("fp").alias("src"), "segment",
                        F.explode(F.transform(F.array(*[F.lit(m).cast("bigint") for m in ball]),
                                              lambda m: F.col("value").bitwiseXOR(m))).alias("value"))
    return (probes.join(table, ["segment", "value"])
            .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, doc, fp, component, component_id)``: the group of near-copies that each document belongs to.

    Fingerprints at ``max_bits`` or fewer differing bits are linked, and a
    group is everything reachable by links; ``component_id`` is its smallest
    ``doc_id``. That is null for a group without ids, and groups can share it
    where rows with different texts share an id; ``component`` is never null
    and belongs to one group. There is one row per input row: rows that repeat a ``doc_id``
    share its number, null and blank texts have fingerprint 0, and an empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.write(fingerprints(docs, shingle))
    distinct = scratch.write(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("_n")))
    groups = connected_components(distinct.select(F.col("fp").alias("vertex")), close_pairs(distinct, max_bits))
    members = scratch.write(distinct.join(groups.withColumnRenamed("vertex", "fp"), "fp"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("_n"))
    named = scratch.write(join_counted(members.withColumnRenamed("_n", "copies"), smallest, "component", members.count()))
    return join_counted(rows, named.select("fp", "component", "component_id", F.col("copies").alias("_n")), "fp", rows.count())
