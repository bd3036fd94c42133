"""The jobs over a folder of tables, each against a plain version of what it promises. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from qavault.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeXYé"), rng.integers(1, 6))) for _ in range(80)]
    found = {i: " ".join(rng.choice(words, rng.integers(1, 90))) for i in range(60)}
    found |= {100 + i: found[i] + (" extra" if i % 2 else "") for i in range(6)}
    return found | {200: None, 201: "", 202: " \n", 203: "日本 😀 x <|endoftext|>", 204: "Long Text " * 4000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{path}/documents.parquet")
    vectors = np.random.default_rng(2).normal(0, 0.2, (160, 64)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900, None, 0), (950, [float("nan")] * 64, 0)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def library_ids(name, texts, end=()):
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tool.no_truncation()
    tool.no_padding()
    return tool, {i: [*tool.encode(t or "", add_special_tokens=False).ids, *end] for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_bpe_round_trip(spark, folder, texts):
    tool, ids = library_ids("byte_bpe_50k.json", texts)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {tuple(r) for r in queries.bpe_round_trip(spark, folder).collect()} == {
        (i, len(x), sha(",".join(map(str, x))), sha(tool.decode(x, skip_special_tokens=False))) for i, x in ids.items()}


def test_language_model_scores(spark, folder, texts):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, found in tokens.items() if not held[i] for t in found)
    total = sum(counts.values())
    base = {i: sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found) for i, found in tokens.items()}
    rows = queries.language_model_scores(spark, folder).collect()
    assert {(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {
        (i, held[i], len(found), sum(counts[t] > 0 for t in found), total) for i, found in tokens.items()}
    assert all(math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-9) and r.score < 0 for r in rows)


def test_token_id_files(spark, folder, texts):
    _, ids = library_ids("byte_bpe_50k.json", texts, end=[0])
    want, start = set(), 0
    for i in sorted(ids):
        want.add((i, start, len(ids[i]), crc(ids[i])))
        start += len(ids[i])
    assert {tuple(r) for r in queries.token_id_files(spark, folder).collect()} == want


def test_fingerprints(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        component = {i: min(component[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in queries.simhash_near_duplicates(spark, folder).collect()} == {
        (i, f"{p:016x}", component[i]) for i, p in prints.items()}


def test_packed_documents(spark, folder, texts):
    _, ids = library_ids("word_bpe_49k.json", texts, end=[1])
    places, sequences = {i: [] for i in ids}, {}
    for r in queries.packed_documents(spark, folder).collect():
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        places[r.doc_id].append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found, size in [*((places[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(found):
            assert start == end and length > 0
            end += length
        assert end == size if size is not None else end <= 2048


def test_nearest_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 900").collect()
    v = {r.vec_id: np.floor(np.array(r.embedding, np.float64) * 256).astype(int) for r in rows}
    want = {(q, rank + 1, i, -s) for q in v if q % 50 == 0
            for rank, (s, i) in enumerate(sorted((-int(v[q] @ v[i]), i) for i in v if i != q)[:5])}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()} == want
