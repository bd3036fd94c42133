"""Removing lines that repeat across documents, also with one word changed, added or left out.

Lines are compared as words. Every line emits its variants, itself with each
word deleted in turn, as hashed keys; lines within one word edit share one. For
two lines of one length it is the variant without the word that differs, so the
key holds its position; otherwise it is the shorter line itself. In either case
the earliest line of a key is a true neighbour of all others, so that keys are
aggregated and no pairs are listed. The word edit distance is then verified on
the texts.

Two lines within one edit also share their first or their second half. Halves
are counted first, and only lines that share one emit variants.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.llm.columns import map_slices, words
from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

# Lines with fewer words are compared as they are: one edit would change too much of them.
MIN_NEAR_WORDS = 10


def halves(found: list[bytes]) -> list[int]:
    """Hashes of which two lines of words share one if one word was changed, added or left out."""
    n = len(found)
    cuts = {(0, n // 2), (0, (n + 1) // 2), (1, -(-n // 2)), (1, -(-(n + 1) // 2))}
    return [xxhash.xxh3_64_intdigest(b" ".join(found[n - c:] if end else found[:c]), end) - (1 << 63) for end, c in sorted(cuts)]


def variants(found: list[bytes]) -> list[tuple[int, int]]:
    """``(key, role)``: 0 for a variant at its position, 1 for one that equals a shorter line, 2 for the line itself."""
    codes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], np.uint64)
    n = len(codes)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))  # words before the deleted one keep their power
        before = np.concatenate([[np.uint64(0)], np.cumsum(codes * power)])
        after = np.cumsum((codes[1:] * power[:-1])[::-1])[::-1] if n > 1 else np.empty(0, np.uint64)
        short = before[:-1] + np.concatenate([after, [np.uint64(0)]])
        placed = (short ^ np.arange(1, n + 1, dtype=np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    signed = lambda x: x.view(np.int64).tolist()
    if n < MIN_NEAR_WORDS:  # it can only be the shorter line of a pair
        return [(k, 2) for k in signed(before[-1:])]
    return [(k, 0) for k in signed(placed)] + [(k, 1) for k in signed(short)] + [(k, 2) for k in signed(before[-1:])]


def one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word was changed, added or left out between two lines."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its place, a 128-bit hash of its words and its halves."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc", "text"))):
            for i, line in enumerate((text or "").split("\n")):
                if found := words(line):
                    rows.append((doc_id, doc, i, xxhash.xxh3_128_digest(b" ".join(found)), halves(found) if len(found) >= MIN_NEAR_WORDS - 1 else []))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          names=["doc_id", "doc", "line", "id", "halves"])

    return map_slices(docs, run, "doc_id bigint, doc bigint, line int, id binary, halves array<bigint>")


def _near(scratch: Scratch, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(id)`` of the distinct lines that are one edit from an earlier one."""
    cut = scratch.write(distinct.select("id", F.explode("halves").alias("half")))
    shared = cut.groupBy("half").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").withColumn("many", F.lit(True))
    ids = join_counted(cut, shared, "half", cut.count()).select("id").distinct()
    # lines are numbered in their order: numbers are aggregated by hashing, records of three columns by sorting
    wanted = (distinct.join(ids, "id", "left_semi").select("first.*", "id")
              .orderBy("doc_id", "doc", "line").withColumn("place", F.monotonically_increasing_id())
              .groupBy("doc").agg(F.collect_list(F.struct("line", "id", "place")).alias("wanted")))
    texts = scratch.write(
        docs.select("doc", F.split("text", "\n").alias("lines")).join(wanted, "doc").dropDuplicates(["doc"])
        .select("doc", "lines", F.explode("wanted").alias("w"))
        .select("w.id", "w.place", F.col("lines")[F.col("w.line")].alias("text")))

    def emit(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                found = [variants(words(t)) for t in part.column("text").to_pylist()]
                at = pa.array(np.repeat(np.arange(len(part)), [len(v) for v in found]))
                keys = np.array([x for v in found for x in v], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1].astype(np.int32)), part.column("place").take(at)],
                                                 names=["key", "role", "place"])

    emitted = scratch.write(texts.select("place", "text").mapInArrow(emit, "key bigint, role int, place bigint"))
    met = (emitted.groupBy("key").agg(F.min(F.when(F.col("role") != 2, F.col("place"))).alias("longer"),
                                      F.min(F.when(F.col("role") != 1, F.col("place"))).alias("shorter"), F.count(F.lit(1)).alias("_n"))
           .where("_n > 1"))
    other = F.when(F.col("role") == 1, F.col("shorter")).when(F.col("role") == 2, F.col("longer")).otherwise(F.least("longer", "shorter"))
    pairs = (join_counted(emitted, met, "key", emitted.count()).select("place", other.alias("other")).where("other < place")
             .groupBy("place").agg(F.min("other").alias("other")))

    def verify(batches):
        for batch in batches:
            right = [one_edit(words(a), words(b)) for a, b in zip(batch.column("text").to_pylist(), batch.column("earlier").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(right, pa.bool_()))], names=["id"])

    earlier = texts.select(F.col("place").alias("other"), F.col("text").alias("earlier"))
    return texts.join(pairs, "place").join(earlier, "other").select("id", "text", "earlier").mapInArrow(verify, "id binary")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier line repeats, and ``dropped``, the numbers of these lines.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept. Lines are
    ordered by ``doc_id`` and position. One is dropped if an earlier line has
    the same words, white space and the case of A-Z aside, or, from ten words
    on, differs from it by one word. Lines without words stay. A null text
    stays null; rows that are equal in ``doc_id`` and ``text`` count as one. A
    column ``dropped`` that ``docs`` has already is replaced.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("bigint"), key.alias("doc"), "text")
    lines = scratch.write(_lines(texts))
    place = F.struct("doc_id", "doc", "line")
    distinct = scratch.write(lines.groupBy("id").agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("_n")))
    near = _near(scratch, texts, distinct).distinct().withColumn("near", F.lit(True))
    known = scratch.write(distinct.drop("halves").join(near, "id", "left").where("_n > 1 or near"))
    repeated = (join_counted(lines.select("id", "doc_id", "doc", "line"), known, "id", lines.count())
                .where(F.coalesce("near", F.lit(False)) | (F.col("first") != place))
                .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_dropped")))
    columns = [c for c in docs.columns if c != "dropped"]
    at = columns.index("text")

    def cut(batches):
        for batch in batches:
            out = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                gone = set(gone)
                out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
            yield batch.set_column(at, "text", pa.array(out, pa.string()))

    marked = docs.select(key.alias("_doc"), F.struct(*columns).alias("_row")).join(repeated, "_doc", "left").select(
        "_row.*", F.array_sort(F.coalesce("_dropped", F.array().cast("array<int>"))).alias("dropped"))
    return marked.mapInArrow(cut, marked.schema)
