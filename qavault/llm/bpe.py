"""Byte-level BPE encoding and decoding.

A text is cut into pieces by the tokenizer's split pattern, and each piece
into tokens by its merge rules: a priority queue holds the rank of every
adjacent pair, the lowest rank is merged first, and a doubly linked list of
symbols keeps the neighbours at hand. Entries whose symbols have changed since
they were queued are stale and skipped. Decoding joins the byte strings of the
vocabulary. Pieces repeat, so each task remembers those it has merged.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.llm.columns import map_slices

# How byte-level vocabularies cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a word always starts a piece, so texts can be cut there; one before white space need not.
CUT, UNCUT = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
# Pieces a task remembers, about 150 bytes each; when it has more, it forgets them all.
REMEMBERED = 300_000


def cut(word: str, before: str) -> list[str]:
    """The pieces of a word and of what stands before it, a space or nothing."""
    return [before + word] if word.isalpha() else SPLIT.findall(before + word)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """``make(key)`` for every key asked for; at most the last two times ``limit`` keys are held."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])] if len(ends) else ids[:0]


class PieceIds(dict):
    """The ids of texts, put together from those of their pieces, which are remembered.

    ``cut(word, before)`` gives the pieces of a word that follows ``before``, a space or at the start of a text nothing.
    ``make`` gives the ids of a list of pieces, where in them each piece's start and how many it has. A key is a piece; its
    value is its number in ``starts`` and ``sizes``, which say where in ``ids`` its ids lie.
    """

    def __init__(self, cut: Callable[[str, str], list[str]], make: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]):
        super().__init__()
        self.cut, self.make, self.new = cut, make, []
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def _of_words(self, words: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, given by their pieces, where in them each word's start and how many it has."""
        if len(self) > REMEMBERED:
            self.clear()
            self.ids, self.starts, self.sizes = self.ids[:0], self.starts[:0], self.sizes[:0]
        numbers, counts = array("q"), array("q", [0])
        for pieces in words:  # one at a time: all of them take much memory
            numbers.extend(map(self.__getitem__, pieces))
            counts.append(len(pieces))
        if self.new:
            ids, starts, sizes = self.make(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + starts])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            self.new = []
        numbers = np.frombuffer(numbers, np.int64)
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return gather(self.ids, self.starts[numbers], sizes), ends[:-1], np.diff(ends)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; each different word of them is cut once."""
        uncut = [UNCUT.search(t) is not None for t in texts]
        words = pa.concat_arrays([pa.compute.split_pattern(pa.array([t for t, u in zip(texts, uncut) if not u], pa.string()), " "),
                                  pa.array([CUT.split(t) for t, u in zip(texts, uncut) if u], pa.list_(pa.string()))])
        bounds, found = words.offsets.to_numpy(), words.values.dictionary_encode()
        first, different = words.values.take(words.offsets[:-1]).to_pylist(), found.dictionary.to_numpy(zero_copy_only=False)
        ids, starts, sizes = self._of_words(chain((self.cut(w, " ") for w in different), (self.cut(w, "") for w in first)))
        at = found.indices.to_numpy().copy()
        at[bounds[:-1]] = len(different) + np.arange(len(first))
        out = [np.empty(0, np.uint32)] * len(texts)
        for i, a, b in zip(np.argsort(uncut, kind="stable").tolist(), bounds, bounds[1:]):
            out[i] = gather(ids, starts[at[a:b]], sizes[at[a:b]])
        return out


class ByteBpe:
    """A byte-level BPE tokenizer, from the text of its JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab, of = data["model"]["vocab"], byte_characters()
        self.symbol = [0] * 256
        for c, b in of.items():
            self.symbol[b] = vocab[c]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in data["model"]["merges"]]
        self.rank = {(a, b): r for r, (a, b, _) in reversed(list(enumerate(self.merges)))}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = {i: bytes(of[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = PieceIds(cut, self._merge_all)

    def _merge_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, ends = bytearray(), [0]
        for piece in pieces:
            ids += self.merge(piece)
            ends.append(len(ids) // 4)
        return np.frombuffer(ids, np.uint32), np.array(ends[:-1]), np.diff(ends)

    def merge(self, piece: str) -> bytes:
        """The tokens of one piece, as 32-bit integers."""
        symbols = [self.symbol[b] for b in piece.encode()]
        end, rank, merges = len(symbols), self.rank, self.merges
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(r, i) for i in range(end - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapify(queue)
        while queue:
            r, i = heappop(queue)
            left, right, merged = merges[r]
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue  # stale
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k != end:
                before[k] = i
                if (r := rank.get((merged, symbols[k]))) is not None:
                    heappush(queue, (r, i))
            if (h := before[i]) >= 0 and (r := rank.get((symbols[h], merged))) is not None:
                heappush(queue, (r, h))
        return array("I", [s for s in symbols if s >= 0]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of every text; the strings of special tokens in it become those tokens."""
        parts = [self.parts.split(t) if self.parts and t and any(s in t for s in self.special) else [t or ""] for t in texts]
        plain = iter(self.pieces.encode([p for of in parts for p in of if p not in self.special]))
        return [np.concatenate([[self.special[p]] if p in self.special else next(plain) for p in of]).astype(np.int32) for of in parts]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _definition(df: DataFrame, path: str):
    # one file of a few megabytes, read by the driver, so that executors need no copy of it
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``, which has ``doc_id`` and ``text``.

    A null or empty text has no ids. Rows that repeat a ``doc_id`` are encoded
    one by one; other columns are ignored.
    """
    definition = _definition(docs, tokenizer_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = tokenizer(definition.value)
        found = bpe.encode(batch.column("text").to_pylist())
        ends = np.cumsum([0, *map(len, found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens``, which has ``doc_id`` and ``ids``, with the text that the ids stand for as ``text``."""
    definition = _definition(tokens, tokenizer_path)

    def run(batches):
        bpe = tokenizer(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [bpe.decode([] if x.values is None else x.values.to_numpy().tolist()) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
