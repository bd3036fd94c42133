"""Files of token ids, compressed by a range coder that mixes the predictions of three contexts.

Two ids are likely to come next: the one that last followed the two ids before,
and the one that last followed the id before. How likely each is, three models
tell: what followed two ids (order 2), what followed one (order 1), and how
often the id came so far (order 0). Their estimates are mixed as log-odds, with
weights that are fitted to what came true. The rest of the coder's range serves
all ids, by their counts. A record's blocks are coded side by side, one id of
each at a time, and learn from one another: they share the models, so a record
is read as a whole.

A record is a header line of JSON (documents, their sizes, the blocks' bytes, a checksum)
and the coded bytes; files sort by name in the order of their rows.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qavault.llm.columns import map_slices

BLOCK_IDS = 512
# Ids that a record holds, about: its blocks are coded side by side.
RECORD_IDS = 2 << 20
# Ids are below this.
MOST_IDS = 1 << 16
# Pairs of ids are told apart by so many bits.
PAIR_BITS = 18
# The range is dealt out in this many parts, and what the likely ids leave of it in so many shares.
PARTS_BITS, SHARES_BITS = 30, 20
# Mixed chances are of 65,536 and stay within these bounds, so that every id keeps a part of the range.
MIXED = (64, 63488)
# Log-odds are in steps of 1/256, from -8 to 8.
ODDS = 2047
STRETCH = np.array([round(256 * math.log((i + 0.5) / (4095.5 - i))) for i in range(4096)]).clip(-ODDS, ODDS)
SQUASH = np.array([round(65536 / (1 + math.exp(-i / 256))) for i in range(-ODDS, ODDS + 1)]).clip(*MIXED)
# A context: how often in a row the likely ids of order 1 and 2 have followed (up to 3 times), whether they are the same, and how common the id is.
RUN_ONE, RUN_TWO, SAME, COMMON = (x.ravel() for x in np.indices((16, 2, 4, 4))[[3, 2, 1, 0]])
# What each model looks at.
MODELS = np.stack([RUN_ONE + 4 * RUN_TWO + 16 * SAME, RUN_ONE + 4 * SAME, COMMON])
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
WORD = np.uint64(16)


class _Model:
    """The predictions for the next id of many blocks side by side; ``n`` is how many of them still run."""

    def __init__(self, blocks: int):
        # the id that last followed, and above its 16 bits how often it did so in a row, up to 3 times
        self.one, self.two = np.zeros(MOST_IDS, np.int64), np.zeros(1 << PAIR_BITS, np.int64)
        self.before = self.before_that = np.zeros(blocks, np.int64)
        # how often the likely id of order 2 was wrong and right in each context; the same for order 1, and then when it was not asked
        self.met_two, self.met_one = np.zeros((2, len(COMMON)), np.int64), np.zeros((4, len(COMMON)), np.int64)
        self.weights = np.full((2, 3), 26000)
        self.seen, self.total = np.zeros(MOST_IDS, np.int64), 0
        self.count(np.zeros((0, blocks), np.int64))

    def count(self, ids: np.ndarray) -> None:
        """Learn from the ids that came since the last time, ``ids[time, block]``."""
        self.total += ids.size
        self.seen += np.bincount(ids.ravel(), minlength=MOST_IDS)
        # every id has one share; the others go by counts, where as many as there are different ids go to all ids alike
        new = int(np.count_nonzero(self.seen)) + 1
        self.width = (((1 << SHARES_BITS) - MOST_IDS) * (self.seen * MOST_IDS + new) // ((self.total + new) * MOST_IDS)).astype(np.int32) + 1
        self.begin = np.cumsum(self.width, dtype=np.int32) - self.width
        self.counted = np.repeat(np.arange(MOST_IDS, dtype=np.uint16), self.width)  # the id at every share
        self.common = np.frexp(self.width)[1].clip(0, 15).astype(np.int64)
        self._mix()

    def _mix(self) -> None:
        """The mixed chance of every context, in whole numbers, so that all machines agree."""
        self.mixed = np.empty((2, len(COMMON)), np.int64)
        for i, (wrong, right) in enumerate((self.met_two, self.met_one[:2])):
            asked, odds = wrong + right, []
            for of in MODELS:
                all_, hits = np.zeros(32, np.int64), np.zeros(32, np.int64)
                np.add.at(all_, of, asked)
                np.add.at(hits, of, right)
                odds.append(STRETCH[((hits * 4 + 1) * 4095 // (all_ * 4 + 4))[of]])
            odds = np.stack(odds)
            for step in range(9):
                mixed = SQUASH[((self.weights[i][:, None] * odds).sum(axis=0) >> 16).clip(-ODDS, ODDS) + ODDS]
                if step < 8:
                    self.weights[i] += (odds * ((right << 16) - asked * mixed)).sum(axis=1) // (1024 * (int(asked.sum()) + 64))
            self.mixed[i] = mixed

    def predict(self, n: int) -> None:
        """Deal out the range: two ids before, one id before, counts."""
        self.at_one, two = self.before[:n], self.before_that[:n]
        self.at_two = ((self.at_one * 40503 + two) * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - PAIR_BITS)
        self.last_one, self.last_two = self.one[self.at_one], self.two[self.at_two]
        self.id_one, self.id_two = self.last_one & 0xFFFF, self.last_two & 0xFFFF
        self.same = self.id_one == self.id_two
        runs = (self.last_one >> 16) + (self.last_two >> 16) * 4 + self.same * 16
        self.context_two, self.context_one = runs + self.common[self.id_two] * 32, runs + self.common[self.id_one] * 32
        self.end_two = self.mixed[0][self.context_two] << (PARTS_BITS - 16)
        left = (1 << PARTS_BITS) - self.end_two
        self.size_one = (left >> 16) * self.mixed[1][self.context_one] * ~self.same
        self.end_one = self.end_two + self.size_one
        self.unit = (left - self.size_one) >> SHARES_BITS

    def part(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the range begin and how wide they are; the first prediction that holds counts."""
        begin = np.where(by_two, 0, np.where(by_one, self.end_two, self.end_one + self.unit * self.begin[ids]))
        return begin.astype(np.uint64), np.where(by_two, self.end_two, np.where(by_one, self.size_one, self.unit * self.width[ids])).astype(np.uint64)

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        size, idle = len(COMMON), by_two | self.same  # the second id is only asked about when the first is wrong
        self.met_two += np.bincount(self.context_two + by_two * size, minlength=2 * size).reshape(2, size)
        self.met_one += np.bincount(self.context_one + by_one * size + idle * (2 * size), minlength=4 * size).reshape(4, size)
        self.one[self.at_one] = np.where(self.id_one == ids, np.minimum(self.last_one + 65536, self.id_one + 196608), ids)
        self.two[self.at_two] = np.where(by_two, np.minimum(self.last_two + 65536, self.id_two + 196608), ids)
        self.before_that, self.before = self.before, ids


def _count_at(t: int) -> bool:
    """Whether the models are brought up to date when each block has ``t`` ids."""
    return t > 0 and (t % 128 == 0 or t & (t - 1) == 0)


def _shift(low: np.ndarray, size: np.ndarray, move) -> None:
    """Move settled words of 16 bits out of the ranges; ``move(blocks, words)`` gets each."""
    at = np.flatnonzero(((low ^ (low + size)) < TOP) | (size < BOTTOM))
    while len(at):
        l, s = low[at], size[at]
        s = np.where((l ^ (l + s)) < TOP, s, (~l + np.uint64(1)) & (BOTTOM - np.uint64(1)))  # too small to go on: give up what lies over the next word
        move(at, l >> np.uint64(48))
        low[at], size[at] = l, s = l << WORD, s << WORD
        at = at[((l ^ (l + s)) < TOP) | (s < BOTTOM)]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """The coded ids of each block; blocks must be ordered from long to short."""
    if not blocks:
        return []
    sizes = np.array([len(b) for b in blocks])
    ids = np.zeros((int(sizes.max(initial=0)), len(blocks)), np.int64)
    for i, b in enumerate(blocks):
        ids[:len(b), i] = b
    model, low, size = _Model(len(blocks)), np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    out, filled = np.zeros((len(blocks), 2 * len(ids) + 8), ">u2"), np.zeros(len(blocks), np.int64)

    def move(at, words):
        out[at, filled[at]] = words
        filled[at] += 1

    counted = 0
    for t in range(len(ids)):
        n = int(np.searchsorted(-sizes, -t))
        if _count_at(t):
            model.count(ids[counted:t, :n])
            counted = t
        now = ids[t, :n]
        model.predict(n)
        by_two, by_one = now == model.id_two, now == model.id_one
        begin, width = model.part(now, by_two, by_one)
        part = size[:n] >> np.uint64(PARTS_BITS)
        low[:n] += part * begin
        size[:n] = part * width
        _shift(low[:n], size[:n], move)
        model.learn(now, by_two, by_one)
    for shift in (48, 32, 16, 0):
        move(np.arange(len(blocks)), (low >> np.uint64(shift)) & np.uint64(0xFFFF))
    return [o[:f].tobytes() for o, f in zip(out, filled)]


def decode_blocks(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids that ``encode_blocks`` coded; ``sizes`` must be ordered from large to small."""
    if not coded:
        return []
    count, model = np.array(sizes, np.int64), _Model(len(coded))
    data = np.zeros((len(coded), max(map(len, coded), default=0) // 2 + 4), np.uint64)
    for i, c in enumerate(coded):
        data[i, :len(c) // 2] = np.frombuffer(c, ">u2")
    low, size = np.zeros(len(coded), np.uint64), np.full(len(coded), 2**64 - 1, np.uint64)
    value, read = np.zeros(len(coded), np.uint64), np.zeros(len(coded), np.int64)

    def move(at, _):
        value[at] = (value[at] << WORD) | data[at, read[at]]
        read[at] += 1

    for _ in range(4):
        move(np.arange(len(coded)), None)
    ids = np.zeros((int(count.max(initial=0)), len(coded)), np.int64)
    counted = 0
    for t in range(len(ids)):
        n = int(np.searchsorted(-count, -t))
        if _count_at(t):
            model.count(ids[counted:t, :n])
            counted = t
        model.predict(n)
        part = size[:n] >> np.uint64(PARTS_BITS)
        at = np.minimum((value[:n] - low[:n]) // part, np.uint64((1 << PARTS_BITS) - 1)).astype(np.int64)
        by_two = at < model.end_two
        # quotients of such numbers are exact in floating point; those of ids that a prediction gave are not used
        share = np.minimum(np.maximum((at - model.end_one) / model.unit, 0).astype(np.int64), len(model.counted) - 1)
        now = np.where(by_two, model.id_two, np.where(at < model.end_one, model.id_one, model.counted[share]))
        by_one = now == model.id_one
        begin, width = model.part(now, by_two, by_one)
        low[:n] += part * begin
        size[:n] = part * width
        _shift(low[:n], size[:n], move)
        ids[t, :n] = now
        model.learn(now, by_two, by_one)
    return [ids[:s, i].astype("<u4") for i, s in enumerate(sizes)]


def write(tokens: DataFrame, target: str) -> None:
    """Write ``tokens`` to the new folder ``target``, in the order of its rows.

    It has ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers below
    65,536; a larger one fails. Documents without ids are kept.
    """
    def record(part: pa.RecordBatch) -> pa.RecordBatch:
        docs = [np.frombuffer(x, "<u4") for x in part.column("ids").to_pylist()]
        ids = np.concatenate(docs)
        if ids.max(initial=0) >= MOST_IDS:
            raise ValueError(f"token ids must be below {MOST_IDS}")
        coded = encode_blocks([ids[a:a + BLOCK_IDS] for a in range(0, len(ids), BLOCK_IDS)])
        head = {"docs": part.column("doc_id").to_pylist(), "sizes": [len(d) for d in docs],
                "block_ids": BLOCK_IDS, "coded": [len(c) for c in coded], "crc32": zlib.crc32(ids)}
        return pa.RecordBatch.from_pydict({"value": pa.array([json.dumps(head).encode() + b"\n" + b"".join(coded)], pa.binary())})

    coded = map_slices(tokens.select("doc_id", "ids"), record, "value binary", text="ids", slice_bytes=4 * RECORD_IDS)
    coded.select(F.col("value").cast("string").alias("value")).write.text(target)


def _records(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    at = 0
    while at < len(content):
        line = content.index(b"\n", at)
        head, at, coded = json.loads(content[at:line]), line + 1, []
        for length in head["coded"]:
            coded.append(content[at:at + length])
            at += length
        at += 1  # the writer ends every record with a line feed
        size, block = sum(head["sizes"]), head["block_ids"]
        ids = np.concatenate([*decode_blocks(coded, [min(block, size - a) for a in range(0, size, block)]), np.empty(0, "<u4")])
        if zlib.crc32(ids) != head["crc32"]:
            raise ValueError("the token ids of a record differ from its checksum")
        yield from zip(head["docs"], np.split(ids, np.cumsum(head["sizes"])[:-1]))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, place, doc_id, ids)`` of every document in the files of ``folder``; ``file`` and ``place`` give their order."""
    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                place = 0
                for part in batched(_records(content.as_py()), 1024):  # a file's ids take many times its size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(part)), pa.array(range(place, place + len(part)), pa.int64()), pa.array([r[0] for r in part], pa.int64()),
                         pa.array([r[1].tobytes() for r in part], pa.binary())], names=["file", "place", "doc_id", "ids"])
                    place += len(part)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, "file string, place bigint, doc_id bigint, ids binary")
