"""Packing documents into training sequences with their nearest neighbours by BM25.

Documents are dealt into shards by what they are about, so that neighbours meet
however many shards there are. Their weighted terms are projected to short
vectors; a tree fitted on a sample of these halves the corpus again and again
across the direction in which documents differ most. A leaf that holds too much
is cut along that direction once more.

Each shard has its own inverted index over token ids; how rare a term is, is
counted over the whole corpus. A document fills a sequence; what room is left
goes to the unused documents of the shard that match it best, in order, and the
last one is cut where the sequence is full and seeds the next. So a shard has
one sequence that is not full at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.llm.bpe import gather
from qavault.llm.tokens import with_ids
from qavault.sources.store import Scratch

# Token ids that a shard holds, about.
SHARD_TOKENS = 1_500_000
SATURATION, LENGTH_SHARE = 1.2, 0.75
DIMENSIONS = 64
# Documents that the tree is fitted on: so many for each shard, and at most so many (64 MB of vectors).
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 1 << 18
# A leaf with over this many times SHARD_TOKENS is cut again, at some of so many quantiles.
OVERSIZE, QUANTILES = 1.5, 1000
# Terms that over one in so many documents of a shard hold have a row of weights for all its documents; others have lists.
OFTEN = 8


def _terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different token ids of each document in ascending order, how often it holds them, and the document."""
    keys = np.concatenate([*docs, np.empty(0, np.uint32)]).astype(np.int64)
    keys += np.repeat(np.arange(len(docs)) << 32, list(map(len, docs)))
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys)), keys[first] >> 32


class Terms:
    """How many documents hold each token id, and how long documents are on average."""

    def __init__(self, frequency: np.ndarray, documents: int, tokens: int):
        self.documents, self.tokens = documents, tokens
        self.mean_size = tokens / max(1, documents)
        self.idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Terms:
        return cls(np.bincount(_terms(docs)[0]), len(docs), sum(map(len, docs)))


class Bm25:
    """An inverted index over the token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray], corpus: Terms):
        terms, counts, owner = _terms(docs)
        self.terms = np.split(terms, np.searchsorted(owner, np.arange(1, len(docs))))
        size = np.array([len(d) for d in docs], np.float64)
        order = np.argsort(terms, kind="stable")
        self.owner, terms, counts = owner[order], terms[order], counts[order].astype(np.float64)
        self.at = np.searchsorted(terms, np.arange(int(terms[-1]) + 2))
        length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size / corpus.mean_size)
        self.weight = corpus.idf[terms] * counts * (SATURATION + 1) / (counts + length[self.owner])
        held = np.diff(self.at)
        often = np.flatnonzero(held * OFTEN > len(docs))
        self.row = np.full(len(held), -1)
        self.row[often] = np.arange(len(often))
        self.table, row = np.zeros((len(often), len(docs))), self.row[terms]
        self.table[row[row >= 0], self.owner[row >= 0]] = self.weight[row >= 0]

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents by falling score for all terms of ``seed``, then the others by position."""
        terms = self.terms[seed]
        row = self.row[terms]
        scores, seldom = self.table[row[row >= 0]].sum(axis=0), terms[row < 0]
        start, size = self.at[seldom], self.at[seldom + 1] - self.at[seldom]
        scores += np.bincount(gather(self.owner, start, size), gather(self.weight, start, size), len(unused))
        scores[~unused] = -1
        while scores[best := int(scores.argmax())] > 0:  # few are asked for
            scores[best] = -1
            yield best
        yield from np.flatnonzero(scores == 0).tolist()


class Tree:
    """Halves documents by their vectors until each leaf has about the tokens of one shard."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, leaves: int):
        self.direction, self.cut, self.children = [], [], []
        self._grow(vectors, sizes, leaves)
        self.direction, self.cut, self.children = np.array(self.direction, np.float32), np.array(self.cut), np.array(self.children)

    def _grow(self, vectors: np.ndarray, sizes: np.ndarray, leaves: int) -> int:
        node = len(self.cut)
        apart = vectors - vectors.mean(axis=0) if len(vectors) else np.zeros((1, DIMENSIONS), np.float32)
        direction = np.linalg.eigh(apart.T @ apart)[1][:, -1]
        self.direction.append(direction)
        self.cut.append(0.0)
        self.children.append((-1, -1))
        if leaves > 1 and len(vectors) > 1:
            along = vectors @ direction
            order = np.argsort(along, kind="stable")
            held = np.cumsum(sizes[order])
            self.cut[node] = float(along[order[np.searchsorted(held, held[-1] * (leaves // 2) / leaves)]])
            low = along <= self.cut[node]
            if not low.all():
                self.children[node] = (self._grow(vectors[low], sizes[low], leaves // 2),
                                       self._grow(vectors[~low], sizes[~low], leaves - leaves // 2))
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of every vector and its position along the leaf's direction."""
        node = np.zeros(len(vectors), np.int64)
        while True:
            along = np.einsum("ij,ij->i", vectors, self.direction[node])
            following = self.children[node, (along > self.cut[node]).astype(np.int64)]
            if (following < 0).all():
                return node, along
            node = np.where(following < 0, node, following)


@lru_cache(maxsize=1)
def _signs(terms: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2, (terms, DIMENSIONS)).astype(np.float32) * 2 - 1


def vectors(docs: list[np.ndarray], corpus: Terms) -> np.ndarray:
    """A vector of length 1 for each document; its angles are about those between the weighted terms."""
    signs, out = _signs(len(corpus.idf)), np.zeros((len(docs), DIMENSIONS), np.float32)
    terms, counts, owner = _terms(docs)
    weights, at = (corpus.idf[terms] * (1 + np.log(counts))).astype(np.float32), np.searchsorted(owner, np.arange(len(docs) + 1)).tolist()
    for row, a, b in zip(out, at, at[1:]):
        row[:] = weights[a:b] @ signs[terms[a:b]]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _ids(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u4") for x in batch.column("ids")]


def _count_terms(coded: DataFrame) -> Terms:
    def count(batches):
        held, documents, tokens = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            docs = _ids(batch)
            found = np.bincount(_terms(docs)[0], minlength=len(held))
            found[:len(held)] += held
            held, documents, tokens = found, documents + len(docs), tokens + sum(map(len, docs))
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [-1, -2])), pa.array(np.append(held[terms], [documents, tokens]))],
                                         names=["term", "n"])

    found = dict(coded.select("ids").mapInArrow(count, "term bigint, n bigint")
                 .groupBy("term").agg(F.sum("n")).collect())  # one row per entry of the vocabulary
    documents, tokens = found.pop(-1, 0), found.pop(-2, 0)
    frequency = np.zeros(max(found, default=0) + 1)
    frequency[list(found)] = list(found.values())
    return Terms(frequency, documents, tokens)


def _deal(scratch: Scratch, coded: DataFrame, corpus: Terms) -> DataFrame:
    """``coded`` with the number of each document's ``shard``."""
    shards = max(1, round(corpus.tokens / SHARD_TOKENS))
    if shards == 1:
        return coded.withColumn("shard", F.lit(0).cast("bigint"))
    context = coded.sparkSession.sparkContext
    terms = context.broadcast(corpus)

    def project(batches):
        for batch in batches:
            docs = _ids(batch)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors(docs, terms.value)], pa.binary()),
                                              pa.array([len(d) for d in docs], pa.int64())], names=["vector", "size"])

    share = min(1.0, min(MAX_SAMPLE, SAMPLE_PER_SHARD * shards) / corpus.documents)
    sample = coded.select("ids").sample(share, 1).mapInArrow(project, "vector binary, size bigint").toArrow()  # about MAX_SAMPLE rows at most
    known = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    tree = context.broadcast(Tree(known, sample.column("size").to_numpy(), shards))

    def placed(batches):
        """Batches with their documents' leaves and positions; copies are set apart a little, so that a cut can part them."""
        before = 0
        for batch in batches:
            docs = _ids(batch)
            leaf, along = tree.value.place(vectors(docs, terms.value))
            apart = (np.arange(before, before + len(docs)) * 0.6180339887498949) % 1
            before += len(docs)
            yield batch, docs, leaf, along + 1e-3 * apart

    def sizes(batches):
        for _, docs, leaf, along in placed(batches):
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(along.astype(np.float64)), pa.array([len(d) for d in docs], pa.int64())],
                                             names=["leaf", "along", "size"])

    places = scratch.write(coded.select("ids").mapInArrow(sizes, "leaf bigint, along double, size bigint"))
    held = dict(places.groupBy("leaf").agg(F.sum("size")).collect())  # one row per leaf
    large = {leaf: -(-n // SHARD_TOKENS) for leaf, n in held.items() if n > OVERSIZE * SHARD_TOKENS}
    cuts = {}
    if large:
        wanted = coded.sparkSession.createDataFrame([(leaf,) for leaf in large], "leaf bigint")
        steps = [i / QUANTILES for i in range(1, QUANTILES)]
        for leaf, at in places.join(F.broadcast(wanted), "leaf").groupBy("leaf").agg(F.percentile_approx("along", steps)).collect():
            n = min(large[leaf], QUANTILES)
            cuts[leaf] = np.array([at[i * QUANTILES // n - 1] for i in range(1, n)])
    first, number = {}, 0
    for leaf in sorted(held):
        first[leaf], number = number, number + 1 + len(cuts.get(leaf, ()))

    def number_shards(batches):
        for batch, _, leaf, along in placed(batches):
            shard = [first[n] + (int(np.searchsorted(cuts[n], a)) if n in cuts else 0) for n, a in zip(leaf.tolist(), along.tolist())]
            yield batch.append_column("shard", pa.array(shard, pa.int64()))

    return coded.mapInArrow(number_shards, "doc_id bigint, ids binary, shard bigint")


def pack_shard(docs: list[np.ndarray], window: int, corpus: Terms | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece; each id lies in exactly one."""
    index, unused = Bm25(docs, corpus or Terms.of(docs)), np.ones(len(docs), bool)
    sequence = offset = 0
    following = 0
    source: Iterator[int] | None = None
    while True:
        if source is None:  # a new seed: the first unused document
            while following < len(docs) and not unused[following]:
                following += 1
            if following == len(docs):
                return
            doc = following
        else:
            doc = next((d for d in source if unused[d]), None)
            if doc is None:
                return
        unused[doc] = False
        start, size = 0, len(docs[doc])
        while start < size:
            length = min(size - start, window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, source = sequence + 1, 0, None
        if offset and source is None:
            source = index.neighbours(doc, unused)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: the pieces of all training sequences.

    ``docs`` has ``doc_id`` and ``text``. Every text is tokenized whole, null
    and empty ones included, and followed by ``end_id``. ``ids`` holds a
    piece's ids as little-endian unsigned 32-bit integers. Rows that repeat a
    ``doc_id`` are packed one by one; an empty table gives no pieces.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    coded = scratch.write(with_ids(docs, tokenizer_path, end_id))
    corpus = _count_terms(coded)
    dealt, terms = _deal(scratch, coded, corpus), docs.sparkSession.sparkContext.broadcast(corpus)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        names, shard = table.column("doc_id").to_pylist(), table.column("shard")[0].as_py()
        ids = _ids(table)
        rows = [(names[d], at, n, ids[d][at:at + n].tobytes(), len(ids[d]), (shard << 32) + s, o)
                for d, at, n, s, o in pack_shard(ids, window, terms.value)]
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table({c: pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in zip(columns, zip(*rows))})

    return dealt.groupBy("shard").applyInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
