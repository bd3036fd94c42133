"""Scoring texts with a backoff automaton of smoothed word pairs, learnt from the whole corpus.

The states are the words seen in training. From a state an arc leads along every
pair seen in training, with its smoothed log-probability; any other word takes
the state's failure arc, at a price, to the root, which has an arc for every
word. One pass over a text from left to right carries the state and adds up the
weights.

The automaton grows with the corpus, so no task holds it all. Documents are
gathered in chunks of bounded size. A chunk asks for the counts of its own words
and pairs; the questions are dealt out by key, added up over all chunks and
answered in order. A chunk then has every arc that its texts can take.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.llm.columns import map_slices, words
from qavault.sources.store import Scratch

CHUNK_BYTES = 4 << 20
# Keys that a task adds up at once, about.
PART_KEYS = 2_000_000
# Shares of the failure arc to choose from, for states by the size of their count.
SHARES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.999])
SIZES = 48
END = 0  # the local number of the token that ends a text


def pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on: small numbers then compress to little."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _gather(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for a run of documents: their tokens as local numbers, and the hash of each word."""
    number, texts = {b"": END}, []
    for text in batch.column("text").to_pylist():
        found = words(text)
        texts.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.int32, len(found)))
        texts.append(np.array([END], np.int32))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
    sizes = np.array([len(t) + 1 for t in texts[::2]], np.int64)
    return pa.RecordBatch.from_pydict({
        "chunk": [int.from_bytes(os.urandom(7))], "ids": [batch.column("doc_id").fill_null(0).to_numpy().tobytes()],
        "nameless": [batch.column("doc_id").is_null().to_numpy(zero_copy_only=False).tobytes()],
        "learn": [np.array(batch.column("learn").to_pylist(), bool).tobytes()], "sizes": [sizes.tobytes()],
        "tokens": [pack(np.concatenate(texts))], "words": [hashes.tobytes()]})


class Chunk:
    """The tokens of a chunk and the distinct words and pairs among them, by key."""

    def __init__(self, row: dict):
        self.row = row
        self.ids, self.sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        tokens, hashes = unpack(row["tokens"], np.int32), np.frombuffer(row["words"], np.uint64)
        self.learn = np.repeat(np.frombuffer(row["learn"], bool), self.sizes)
        before = np.concatenate([[END], tokens[:-1]])  # every text starts where the last one ended
        with np.errstate(over="ignore"):
            pairs = (hashes[before] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[tokens] + np.uint64(0x165667B19E3779F9))
            pairs *= np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.word, self.before = place[tokens], place[before]
        pair_keys, pair = np.unique(pairs, return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.keys = (hashes[order], pair_keys)

    def questions(self, parts: int):
        """``(size, part, keys, counts)``: what each part is asked, with the counts of this chunk; keys as steps from one to the next."""
        for size, keys, at in ((1, self.keys[0], self.word), (2, self.keys[1], self.pair)):
            counts = np.bincount(at[self.learn], minlength=len(keys)).astype(np.uint32)
            cuts = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
            for part, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
                if len(k):
                    yield size, part, pack(np.diff(k, prepend=np.uint64(0))), pack(c)

    def answered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token the corpus counts of the state it is read in, of itself and of the pair."""
        answers = sorted(self.row["answers"], key=lambda a: (a["size"], a["part"]))
        of = [np.concatenate([unpack(a["counts"], np.int64) for a in answers if a["size"] == s]) for s in (1, 2)]
        return of[0][self.before], of[0][self.word], of[1][self.pair]


def _answer(table: pa.Table) -> pa.Table:
    """Add up one part's counts over all chunks and answer each chunk in the order it asked."""
    keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table.column("keys")]
    every = np.concatenate(keys)
    distinct, at = np.unique(every, return_inverse=True)
    totals = np.bincount(at, np.concatenate([unpack(c.as_py(), np.uint32) for c in table.column("counts")]), len(distinct)).astype(np.int64)
    answers = [pack(a) for a in np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])]
    n = len(table)
    return pa.table({"chunk": table.column("chunk"), "size": table.column("size"), "part": table.column("part"),
                     "counts": pa.array(answers, pa.binary()), "total": pa.array([int(totals.sum())] * n), "known": pa.array([int((totals > 0).sum())] * n)})


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(count, 1)).astype(np.int64)


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """``(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; rows where ``learn`` holds are learnt
    from. ``base_score`` is the log10 probability of a text by smoothed word
    counts alone and ``score`` that of the automaton. Words are parted by white
    space, A-Z in lower case; the end of a text is a token, also of a null or
    empty one. With nothing to learn from all words are equally likely. Rows
    that repeat a ``doc_id`` are scored one by one.
    """
    scratch = Scratch(docs.sparkSession, "lm")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = scratch.write(map_slices(rows, _gather, "chunk bigint, ids binary, nameless binary, learn binary, sizes binary, tokens binary, words binary",
                                      slice_bytes=CHUNK_BYTES))
    tokens = chunks.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    parts = max(1, round(tokens / 4 / PART_KEYS))

    def each(fn):
        def run(batches):
            for batch in batches:
                for i in range(len(batch)):
                    yield fn(Chunk(batch.slice(i, 1).to_pylist()[0]))
        return run

    def ask(chunk: Chunk) -> pa.RecordBatch:
        size, part, keys, counts = zip(*chunk.questions(parts))
        return pa.RecordBatch.from_arrays([pa.array([chunk.row["chunk"]] * len(size)), pa.array(size, pa.int32()), pa.array(part, pa.int32()),
                                           pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], names=["chunk", "size", "part", "keys", "counts"])

    asked = chunks.mapInArrow(each(ask), "chunk bigint, size int, part int, keys binary, counts binary")
    answers = scratch.write(asked.groupBy("size", "part").applyInArrow(
        _answer, "chunk bigint, size int, part int, counts binary, total bigint, known bigint"))
    total, known = answers.where("size = 1").groupBy("part").agg(F.max("total").alias("t"), F.max("known").alias("k")).agg(
        F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    ready = scratch.write(chunks.join(answers.groupBy("chunk").agg(F.collect_list(F.struct("size", "part", "counts")).alias("answers")), "chunk"))
    scratch.release(chunks)
    scratch.release(answers)
    everything = total + 0.5 * (known + 1)

    def weigh(chunk: Chunk) -> pa.RecordBatch:
        """How well each share predicts the training tokens, every one left out of its own counts."""
        state, word, pair = (c[chunk.learn] - 1 for c in chunk.answered())
        use = state > 0
        state, word, pair = state[use], word[use], pair[use]
        low, high, at = (word + 0.5) / everything, pair / state, _bucket(state)
        gain = [np.bincount(at, np.log((1 - s) * high + s * low), SIZES) for s in SHARES]
        return pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(SIZES), len(SHARES))), pa.array(np.repeat(np.arange(len(SHARES)), SIZES)),
                                           pa.array(np.concatenate(gain).astype(np.float64))], names=["bucket", "share", "gain"])

    gains = np.zeros((SIZES, len(SHARES)))
    for r in ready.mapInArrow(each(weigh), "bucket bigint, share bigint, gain double").groupBy("bucket", "share").agg(F.sum("gain").alias("g")).collect():
        gains[r.bucket, r.share] = r.g
    # sizes of which nothing was seen take the highest share
    share = SHARES[len(SHARES) - 1 - np.argmax(gains[:, ::-1], axis=1)]

    def travel(chunk: Chunk) -> pa.RecordBatch:
        """Follow every text of a chunk: the state before a token is the word before it, so all steps are known at once."""
        state, word, pair = chunk.answered()
        root = np.log10((word + 0.5) / everything)
        fall = np.where(state > 0, share[_bucket(state)], 1.0)
        arc = np.log10((1 - fall) * pair / np.maximum(state, 1) + fall * 10 ** root)
        step = np.where(pair > 0, arc, np.log10(fall) + root)
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        sums = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), root, step)]
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.ids, mask=np.frombuffer(chunk.row["nameless"], bool)), pa.array(np.frombuffer(chunk.row["learn"], bool)), pa.array(chunk.sizes), pa.array(sums[0]),
             pa.array(np.full(len(chunk.ids), total)), pa.array(sums[1]), pa.array(sums[2])],
            names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return ready.mapInArrow(each(travel), "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                          "base_score double, score double")
