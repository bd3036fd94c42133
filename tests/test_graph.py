"""Post-link graph jobs against brute-force union-find and power iteration."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from qavault import jobs
from qavault.operators.graph import connected_components
from qavault.plans import post_graph as G


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    return comp


def _kept(links: pd.DataFrame, posts: pd.DataFrame, link_type=None) -> pd.DataFrame:
    ids = set(posts["Id"].dropna().astype("int64"))
    k = links.dropna(subset=["PostId", "RelatedPostId"])
    if link_type is not None:
        k = k[k["LinkTypeId"] == link_type]
    return k[k["PostId"].isin(ids) & k["RelatedPostId"].isin(ids)]


def expected_components(links, posts, link_type=None, drop_self=False):
    k = _kept(links, posts, link_type)
    if drop_self:
        k = k[k["PostId"] != k["RelatedPostId"]]
    vertices = set(k["PostId"]) | set(k["RelatedPostId"])
    comp = _union_find(zip(k["PostId"], k["RelatedPostId"]), vertices)
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    return {(int(v), int(c), int(sizes[c])) for v, c in comp.items()}


def expected_rank(links, posts, d=0.85):
    k = _kept(links, posts)
    vertices = sorted(set(k["PostId"]) | set(k["RelatedPostId"]))
    idx = {v: i for i, v in enumerate(vertices)}
    e = k[k["PostId"] != k["RelatedPostId"]][["PostId", "RelatedPostId"]].drop_duplicates()
    n = len(vertices)
    out = np.zeros(n)
    for a in e["PostId"]:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for a, b in zip(e["PostId"], e["RelatedPostId"]):
            nr[idx[b]] += d * r[idx[a]] / out[idx[a]]
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    return {int(v): float(r[idx[v]]) for v in vertices}


def _tables(folder):
    return (pd.read_parquet(f"{folder}/post_links.parquet"), pd.read_parquet(f"{folder}/posts.parquet"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_components_match_union_find(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    links, posts = _tables(folder)
    got = {tuple(r) for r in jobs.post_link_components(spark, folder).collect()}
    assert got == expected_components(links, posts)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_duplicate_clusters_match_union_find(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    links, posts = _tables(folder)
    want = {r for r in expected_components(links, posts, link_type=3, drop_self=True) if r[2] >= 2}
    got = {tuple(r) for r in jobs.duplicate_question_clusters(spark, folder).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, sf001):
    links, posts = _tables(sf001)
    want = expected_rank(links, posts)
    got = {r.post_id: r.rank for r in jobs.post_link_rank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-4 * r


def test_small_graph_with_odd_rows(spark):
    # made-up links: a chain, a self-link, repeated and reversed pairs, a null
    # end, an absent end and a hot post that many posts point at
    posts = spark.createDataFrame([(i,) for i in range(1, 12)], "Id bigint")
    rows = [(1, 1, 2, 1), (2, 2, 3, 1), (3, 4, 4, 1), (4, 5, 6, 3), (5, 6, 5, 3), (5, 6, 5, 3),
            (6, 7, 99, 1), (7, None, 8, 1), (8, 9, 10, 3), (9, 10, 1, 1), (10, 11, 1, 1), (11, 3, 1, 1)]
    links = spark.createDataFrame(rows, "Id bigint, PostId bigint, RelatedPostId bigint, LinkTypeId bigint")
    # force the hot-vertex path: every source is checked for heat
    comps = {tuple(r) for r in G.post_link_components(links, posts, hot_share=0.05).collect()}
    assert comps == {(1, 1, 6), (2, 1, 6), (3, 1, 6), (9, 1, 6), (10, 1, 6), (11, 1, 6),
                     (4, 4, 1), (5, 5, 2), (6, 5, 2)}
    dups = {tuple(r) for r in G.duplicate_question_clusters(links, posts).collect()}
    assert dups == {(5, 5, 2), (6, 5, 2), (9, 9, 2), (10, 9, 2)}
    ranks = {r.post_id: r.rank for r in G.post_link_rank(links, posts, hot_share=0.05, min_rows=0).collect()}
    pdl = links.toPandas()
    want = expected_rank(pdl, posts.toPandas())
    assert set(ranks) == set(want)
    for v, r in want.items():
        assert abs(ranks[v] - r) <= 1e-4 * r


@pytest.mark.parametrize("partitions", [1, 16])
def test_long_chain_and_giant_star_converge(spark, partitions):
    # a chain visited in the order 1, n, n-1, ..., 2 and a star of as many vertices
    n = 2000
    order = [1, *range(n, 1, -1)]
    chain = list(zip(order, order[1:]))
    star = [(n + 1, v) for v in range(n + 2, 2 * n + 1)]
    edges = spark.createDataFrame(chain + star, "src bigint, dst bigint").repartition(partitions)
    vertices = spark.range(1, 2 * n + 2).withColumnRenamed("id", "vertex")
    got = dict(connected_components(vertices, edges).collect())
    assert got == {v: 1 if v <= n else n + 1 if v <= 2 * n else v for v in range(1, 2 * n + 2)}
