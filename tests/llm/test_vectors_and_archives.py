"""Vector jobs against all pairs, and an ARC file through WARC, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qavault.llm import neardup_vectors, vafile, warc


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((30, 16))
    x = np.concatenate([x, x[:20] + 0.05 * rng.standard_normal((20, 16)), x[:10]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] * 16)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), x


def test_near_duplicate_vectors_match_all_pairs(vectors):
    table, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near, label = unit @ unit.T >= 0.95, np.arange(len(x))
    for _ in x:
        label = np.where(near, label, len(x)).min(axis=1)
    want = {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(x))} | {i: (0, i) for i in range(100, 105)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in neardup_vectors.near_duplicates(table).collect()} == want


@pytest.mark.parametrize("size", [1, 3, 16, 100])
def test_codes_estimate_cosines_and_keep_all_near_pairs(size):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, size))
    y = x + 0.3 * rng.standard_normal(x.shape) * rng.random((400, 1))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) @ neardup_vectors.rotation(size).T for v in (x, y))
    code, factor = neardup_vectors.codes(x)
    assert code.shape == (400, -(-size // 8))
    near, kept = x @ y.T >= 0.95, neardup_vectors.may_reach(code, factor, y, 0.95)
    assert near.any() and not (near & ~kept).any()
    assert size < 100 or kept.mean() < 0.05


def test_top_k_matches_all_pairs(vectors):
    table, x = vectors
    whole = np.floor(256 * x).astype(int)
    rows = table.where("vec_id < 60").select("vec_id", F.transform("embedding", lambda c: F.floor(c * 256)).alias("v"))
    want = set()
    for q in range(0, len(x), 7):
        scores = sorted((-int(whole[i] @ whole[q]), i) for i in range(len(x)) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert set(map(tuple, vafile.top_k(rows, F.col("vec_id") % 7 == 0).collect())) == want


def test_arc_becomes_warc(spark, tmp_path):
    def record(url: str, body: bytes) -> bytes:
        block = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
        return f"{url} 1.2.3.4 20240102030405 text/html {len(block)}\n".encode() + block + b"\n"

    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    opening = b"filedesc://x.arc 0.0.0.0 20240101 text/plain %d\n" % len(about) + about + b"\n"
    bodies = [b"same\r\n\r\nWARC/1.1", b"same\r\n\r\nWARC/1.1", b"", b"\xff\x00 not text"]
    content = opening + b"".join(record(f"http://h/{i} x", b) for i, b in enumerate(bodies))
    archives = spark.createDataFrame([("x.arc", bytearray(content)), ("none", None), ("empty", bytearray())], "path string, content binary")
    warc.convert(archives, str(tmp_path / "warc"), prefer=F.col("uri"))
    found = {r.uri: r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert found["filedesc://x.arc"].record_type == "warcinfo"
    assert [found[f"http://h/{i} x"].record_type for i in range(4)] == ["revisit", "response", "response", "response"]
    assert found["http://h/0 x"].refers_to_id == found["http://h/1 x"].record_id
    assert [bytes(found[f"http://h/{i} x"].payload) for i in (1, 2, 3)] == bodies[1:]
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_arc(spark.createDataFrame([("cut.arc", bytearray(content[:-9]))], archives.schema)).collect()
