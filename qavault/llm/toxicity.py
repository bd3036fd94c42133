"""Toxic spans by a linear-chain conditional random field, and a toxicity score per document.

Labels are given for documents. Tokens are labelled from them first: in a
toxic document a word counts as toxic when it, or how it begins, is found in
many places of toxic documents and hardly ever in clean ones. A chain with two
states, clean and toxic, then learns weights for the parts of a word and for the
steps between neighbours. The forward-backward pass gives every token its chance
of being toxic; these add up to a document's score, and tokens that are more
likely toxic than not are its offending spans.

The model is fitted on a bounded sample of labelled documents and is small.
Every text is scored whole.
"""

from __future__ import annotations

import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.llm.bpe import Remembered
from qavault.llm.columns import map_slices

WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>*_~|/\\-#%&"
# A part of a word is toxic evidence when this many toxic documents have it, beside as many
# different neighbours, and this many times as often as clean ones.
MIN_PLACES, MIN_RATIO = 4, 15.0
# Clean documents learnt from for each toxic one at most: the more there are, the fewer rare words look toxic by chance.
CLEAN_PER_TOXIC = 4
PASSES, STEP, SHRINK = 3, 0.5, 1e-3
REMEMBERED = 150_000
SCHEMA = "doc_id bigint, score double, spans array<struct<start:int,end:int,chance:double>>"


def parts(word: str) -> list[str]:
    """What the model sees of a word: itself in lower case and how it begins."""
    w = word.strip(EDGES).lower()
    return [f"={w}", *(w[:n] for n in (4, 5, 6) if len(w) >= n)] if w else []


def unlike(texts: list[str], hashes: int = 6, shingle: int = 5) -> list[int]:
    """Positions of texts of which none is a near-copy of an earlier one, so that copies don't pass for evidence.

    Texts count as near-copies when one of their smallest shingle hashes is the same.
    """
    seen, kept = set(), []
    times = np.random.default_rng(1).integers(1, 2 ** 62, hashes, np.uint64) * 2 + 1
    for i, text in enumerate(texts):
        codes = np.array([zlib.crc32(w.encode()) for w in text.split()], np.uint64)
        if len(codes) == 0:
            continue
        width = min(shingle, len(codes))
        mixed = np.zeros(len(codes) - width + 1, np.uint64)
        for j in range(width):
            mixed = (mixed ^ codes[j:j + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        least = {(k, int((mixed * t).min())) for k, t in enumerate(times)}
        if not least & seen:
            kept.append(i)
        seen |= least
    return kept


class ToxicSpans:
    """The fitted chain: weights of word parts, of the four steps, and of the document score."""

    def __init__(self, texts: list[str], toxic: list[int], rows: dict[int, int] | None = None):
        """``rows``: how many rows of either label the sample stands for."""
        self.weights: dict[str, float] = defaultdict(float)
        self.bias = -3.0
        self.steps = [[0.0, -1.0], [-0.5, 0.5]]
        seen = Counter(p for t in texts for p in {p for w in set(t.split()) for p in parts(w)})
        # a part of few texts tells about those texts, not about words
        known = Remembered(lambda w: [p for p in parts(w) if seen[p] >= MIN_PLACES], REMEMBERED)
        words = [[known[w] for w in t.split()] for t in texts]
        self._learn(words, self._token_labels(words, toxic))
        self.weights = {k: v for k, v in self.weights.items() if abs(v) > 1e-3}
        stands_for = {t: (rows or {}).get(t, n) / n for t in (0, 1) if (n := toxic.count(t))}
        self._score_documents(texts, toxic, np.array([stands_for[t] for t in toxic]) / max(stands_for.values(), default=1))

    @staticmethod
    def _token_labels(words, toxic) -> list[list[int]]:
        places, found, clean = defaultdict(set), defaultdict(int), defaultdict(int)
        for row, label in zip(words, toxic):
            if label:
                for before, here in zip([[], *row], row):
                    for p in here:
                        places[p].add(before[0] if before else "")
                for p in {p for here in row for p in here}:
                    found[p] += 1
            else:
                for p in {p for here in row for p in here}:
                    clean[p] += 1
        ratio = (sum(toxic) + 1) / (len(toxic) - sum(toxic) + 1)
        bad = {p for p, n in found.items() if min(n, len(places[p])) >= max(MIN_PLACES, MIN_RATIO * ratio * (clean[p] + 0.5))}
        return [[int(label and any(p in bad for p in here)) for here in row] for row, label in zip(words, toxic)]

    def _learn(self, words, labels) -> None:
        marked = [i for i, row in enumerate(labels) if any(row)]
        others = [i for i, row in enumerate(labels) if row and not any(row)]
        rng, size = random.Random(1), defaultdict(float)
        order = marked + rng.sample(others, min(len(others), len(marked) + 200))
        for _ in range(PASSES):
            rng.shuffle(order)
            for i in order:
                for name, g in self._slope(words[i], labels[i]).items():
                    size[name] += g * g  # adaptive steps: frequent parts move less each time
                    move = STEP * g / math.sqrt(size[name])
                    if isinstance(name, str):
                        self.weights[name] += move
                    elif name:
                        self.steps[name[0]][name[1]] += move
                    else:
                        self.bias += move

    def _slope(self, row, truth) -> dict:
        """The slope of a text's log-likelihood by word part, step (a pair) and bias (an empty pair)."""
        w, slope = self.weights, defaultdict(float)
        odds = [math.exp(min(30.0, self.bias + sum(w[p] for p in here if p in w))) for here in row]
        ahead, after = self.passes(odds)
        chances = [r * b / (1 + r * b) for r, b in zip(ahead, after)]
        for here, y, p in zip(row, truth, chances):
            if abs(g := y - p) > 1e-4:
                slope[()] += g
                for part in here:
                    slope[part] += g - SHRINK * w[part]
        (cc, ct), (tc, tt) = [[math.exp(x) for x in steps] for steps in self.steps]
        for i, (y, z) in enumerate(zip(truth, truth[1:])):
            if y or z or chances[i] > 1e-4 or chances[i + 1] > 1e-4:
                slope[y, z] += 1
                r, o = ahead[i], odds[i + 1] * after[i + 1]
                both = {(0, 0): cc, (0, 1): ct * o, (1, 0): tc * r, (1, 1): tt * r * o}  # how likely two neighbours are so, given the text
                every = sum(both.values())
                for step, much in both.items():
                    slope[step] -= much / every
        return slope

    def passes(self, odds: list[float]) -> tuple[list[float], list[float]]:
        """For each token toxic against clean, from the tokens up to it and from those after it."""
        (cc, ct), (tc, tt) = [[math.exp(x) for x in row] for row in self.steps]
        ahead, r = [], None
        for o in odds:
            r = o if r is None else o * (ct + tt * r) / (cc + tc * r)
            ahead.append(r)
        after, b = [], 1.0
        for o in reversed(odds):
            after.append(b)
            b = (tc + tt * o * b) / (cc + ct * o * b)
        return ahead, after[::-1]

    def chances(self, odds: list[float]) -> list[float]:
        """The chance of each token being toxic, given its own odds and all others of the text."""
        return [r * b / (1 + r * b) for r, b in zip(*self.passes(odds))]

    def odds(self, word: str) -> float:
        w = self.weights
        return math.exp(min(30.0, self.bias + sum(w.get(p, 0.0) for p in parts(word))))

    def _score_documents(self, texts, toxic, weight) -> None:
        """Fit the weights that turn token chances into a document's score."""
        known = Remembered(self.odds, REMEMBERED)
        x = np.array([self._summary(self.chances([known[w] for w in t.split()])) for t in texts]).reshape(-1, 3)
        y, self.document = np.array(toxic, float), np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))
            slope = x.T @ (weight * (y - p)) - 0.05 * self.document
            self.document = self.document + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), slope)

    @staticmethod
    def _summary(chances: list[float]) -> tuple[float, float, float]:
        first, second = (*heapq.nlargest(2, chances), 0.0, 0.0)[:2]
        return 1.0, first, second

    def score(self, chances: list[float]) -> float:
        z = float(np.dot(self.document, self._summary(chances)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 800, max_chars: int = 8_000) -> ToxicSpans:
    """Learn from ``labels`` (``doc_id``, ``toxic``) on at most ``max_documents`` toxic and four times as many clean documents.

    The sample is chosen by a hash of the id; texts of over ``max_chars`` are
    not learnt from. Null labels are ignored. Without labels of both kinds every document gets the
    score of the kind there is, or one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents * (1 if t else CLEAN_PER_TOXIC))
              for t in (0, 1)]
    # at most (1 + CLEAN_PER_TOXIC) * max_documents ids
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")
            .distinct().limit((1 + CLEAN_PER_TOXIC) * max_documents).toPandas())
    rows = rows.sort_values(["text", "toxic"])
    rows = rows.iloc[unlike(rows["text"].tolist())]
    counts = {int(t): n for t, n in known.groupBy("toxic").count().collect()}
    return ToxicSpans(rows["text"].tolist(), rows["toxic"].astype(int).tolist(), counts)


_known: dict[int, Remembered] = {}


def score(docs: DataFrame, model: ToxicSpans) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``: 0 to 1, and the toxic spans as character offsets.

    A null or empty text has no spans and the lowest score. Rows that repeat a
    ``doc_id`` are scored one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        chain = shared.value
        if id(chain) not in _known:
            _known.clear()
            _known[id(chain)] = Remembered(chain.odds, REMEMBERED)
        odds, scores, spans = _known[id(chain)], [], []
        for text in batch.column("text").to_pylist():
            chances = chain.chances([odds[w] for w in (text or "").split()])
            scores.append(chain.score(chances))
            spans.append([{"start": m.start(), "end": m.end(), "chance": c} for m, c in zip(WORD.finditer(text), chances) if c > 0.5]
                         if max(chances, default=0.0) > 0.5 else [])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                          names=["doc_id", "score", "spans"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), run, SCHEMA)
