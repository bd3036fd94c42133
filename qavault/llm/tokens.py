"""Token ids of whole texts by a tokenizers file, fast where words repeat.

The tokenizer cuts a text into pieces before anything else, so a piece's ids do
not depend on its neighbours. Pieces end where the kind of character changes,
which is found for all texts of a batch at once; each task asks the tokenizers
library once per different piece and remembers the answer. A text for which that
could differ, by rare characters or by a special token's string in it, goes to
the library whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qavault.llm.bpe import byte_characters, gather
from qavault.llm.columns import map_slices

# Spark runs a task per core; the library's own threads would compete with them.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
LOWER_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Scripts in which lower case and word boundaries are the same for all tools.
PLAIN = regex.compile(r"[\t\n\r -~\xa0-įĲ-ɏ‐-‧]")
RARE, SPACE, LETTER, NUMBER, OTHER = range(5)
# Pieces a task remembers, about 150 bytes each; when it has more, it keeps those of the last texts.
REMEMBERED = 400_000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point; the last one stands for all above it."""
    def kind(c: str) -> int:
        return RARE if not PLAIN.fullmatch(c) else SPACE if c.isspace() else LETTER if c.isalpha() else NUMBER if regex.match(r"\p{N}", c) else OTHER

    return np.array([*(kind(chr(i)) for i in range(0x2028)), RARE], np.uint8)


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8, up to the last one in ``_kinds``, and where in ``data`` they start."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[starts].astype(np.uint16)
    wide = np.flatnonzero(points >= 0x80)
    if len(wide):
        at, lead = starts[wide], points[wide].astype(np.int64)
        second, third = data[at + 1] & 0x3F, data[np.minimum(at + 2, len(data) - 1)] & 0x3F
        found = np.where(lead < 0xE0, (lead & 0x1F) << 6 | second, (lead & 0x0F) << 12 | second.astype(np.int64) << 6 | third)
        points[wide] = np.where(lead < 0xF0, np.minimum(found, 0x2028), 0x2028)
    return points, starts


class Encoder:
    """``encode(texts)`` gives the ids that the library gives each text without adding special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        data = json.loads(definition)
        self.special = [t["content"] for t in data["added_tokens"]]
        kinds = [n["type"] for n in (data["normalizer"] or {}).get("normalizers", [])]
        splits = [p.get("pattern", {}).get("Regex") for p in data["pre_tokenizer"].get("pretokenizers", [])]
        self.lower = kinds == ["NFC", "Replace", "Lowercase"] and splits == [LOWER_SPLIT, None]
        self.by_pieces = self.lower or bool(data["pre_tokenizer"].get("use_regex")) and not kinds
        self.shown = {b: c for c, b in byte_characters().items()}
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _cuts(self, points: np.ndarray, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each character; ``first`` are those that start a text.

        White space goes with what follows, where the tokenizer joins or drops it. What follows an apostrophe stays with it.
        """
        space, cut = kind == SPACE, np.ones(len(kind), bool)
        before, here = kind[:-1], kind[1:]
        change = (here != before) & (points[:-1] != ord("'"))
        if self.lower:
            cut[1:] = np.where(space[:-1], False, change | space[1:] | (here == NUMBER))
        else:
            ends = np.zeros(len(kind), bool)  # the last white space before something else is a piece of its own or joins that
            ends[:-1] = ~space[1:]
            ends[first[1:] - 1] = False
            cut[1:] = np.where(space[:-1], np.where(space[1:], ends[1:], points[:-1] != ord(" ")), change | space[1:])
        cut[first] = True
        return cut

    def _new_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        ids, sizes, tokenize, shown = array("I"), array("q"), self.library.model.tokenize, self.shown
        for p in pieces:
            if "'" in p:  # may be several pieces
                found = self._whole(p)
            else:
                found = [t.id for t in tokenize((p if p.isascii() else p.encode().decode("latin-1")).translate(shown))] if p else []
            ids.extend(found)
            sizes.append(len(found))
        return np.frombuffer(ids, np.uint32), np.frombuffer(sizes, np.int64)

    def _number(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece in ``starts`` and ``sizes``, which say where in ``ids`` its ids lie."""
        known, before = self.numbers, len(self.numbers)
        numbers = np.array([known.setdefault(p, len(known)) for p in pieces], np.int64)
        if len(known) > before:
            ids, sizes = self._new_pieces(list(islice(known, before, None)))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        return numbers

    def _forget(self, pieces: list[str], numbers: np.ndarray) -> None:
        """Keep only ``pieces``."""
        kept = dict(zip(pieces, numbers.tolist()))
        numbers = np.fromiter(kept.values(), np.int64, len(kept))
        sizes = self.sizes[numbers]
        self.ids, self.starts, self.sizes = gather(self.ids, self.starts[numbers], sizes), np.cumsum(sizes) - sizes, sizes
        self.numbers = {p: i for i, p in enumerate(kept)}

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string())
        texts = texts.fill_null("")
        if not len(texts) or not self.by_pieces:
            return [np.array(self._whole(t), np.uint32) for t in texts.to_pylist()]
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        if not len(data):
            return [np.empty(0, np.uint32)] * len(texts)
        points, at = _code_points(data)
        kind, rows = _kinds()[points], np.searchsorted(at, bounds - bounds[0])
        whole = np.zeros(len(texts), bool)
        whole[np.searchsorted(rows, np.flatnonzero(kind == RARE), "right") - 1] = True
        for s in self.special:
            whole |= pa.compute.match_substring(texts, s, ignore_case=self.lower).to_numpy(zero_copy_only=False)
        if whole.any():
            rest = iter(self.encode(texts.filter(pa.array(~whole))))
            return [np.array(self._whole(t.as_py()), np.uint32) if w else next(rest) for t, w in zip(texts, whole)]
        first = np.unique(rows[:-1][rows[:-1] < rows[1:]])
        cuts = np.flatnonzero(self._cuts(points, kind, first))
        ends = np.append(at[cuts], len(data)).astype(np.int32)
        found = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        different = found.dictionary
        if self.lower:
            different = pa.compute.utf8_trim_whitespace(pa.compute.utf8_lower(different))
        different = different.to_numpy(zero_copy_only=False).tolist()
        number = self._number(different)
        each = number[found.indices.to_numpy()]
        sizes = self.sizes[each]
        ids, ends = gather(self.ids, self.starts[each], sizes), np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(cuts, rows)]
        if len(self.numbers) > REMEMBERED:
            self._forget(different, number)
        return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def with_ids(docs: DataFrame, tokenizer_path: str, end_id: int, slice_bytes: int = 4 << 20) -> DataFrame:
    """``(doc_id, ids)``: the ids of every text and then ``end_id``, as little-endian unsigned 32-bit integers.

    About ``slice_bytes`` of text are tokenized at a time; less takes less memory and a little more time.
    """
    with open(tokenizer_path, encoding="utf-8") as f:  # a few megabytes
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tool = encoder(definition.value)
        ids = [np.append(x, np.uint32(end_id)).astype("<u4").tobytes() for x in tool.encode(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, ids binary",
                      slice_bytes=slice_bytes)
