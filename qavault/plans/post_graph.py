"""The post-link graph: clusters of linked posts, duplicate clusters, link rank.

The graph is the one ``link_post_post`` stores: rows of ``post_links`` whose
two ends are both existing posts. Ends are checked with integer semi joins
before any hashing, as the link loader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.operators import staging as S
from qavault.operators.graph import connected_components, pagerank
from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch


def kept_links(post_links: DataFrame, posts: DataFrame, link_type: int | None = None) -> DataFrame:
    """``(src, dst)`` of every post link whose two ends are existing posts."""
    ids = posts.select(S.integer_value(posts, "Id").alias("_id"))
    links = post_links
    if link_type is not None:
        links = links.where(F.col("LinkTypeId") == link_type)
    e = links.select(S.integer_value(links, "PostId").alias("src"),
                     S.integer_value(links, "RelatedPostId").alias("dst"))
    e = e.join(ids.withColumnRenamed("_id", "src"), "src", "left_semi")
    return e.join(ids.withColumnRenamed("_id", "dst"), "dst", "left_semi").select("src", "dst")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("vertex")).unionByName(edges.select(F.col("dst").alias("vertex")))


def _with_sizes(components: DataFrame, key: str, size: str) -> DataFrame:
    components = Scratch(components.sparkSession, "component-sizes").write(components)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("_n")).withColumn(size, F.col("_n"))
    return (join_counted(components, sizes, "component", components.count())
            .select(F.col("vertex").alias("post_id"), F.col("component").alias(key), size))


def post_link_components(post_links: DataFrame, posts: DataFrame, **kw) -> DataFrame:
    """``(post_id, component_id, component_size)`` for every post with a kept link.

    Direction, repetition, link type and self-links add no connection; a
    post linked only to itself is a component of size 1.
    """
    edges = Scratch(posts.sparkSession, "post-links").write(kept_links(post_links, posts))
    comps = connected_components(_ends(edges), edges, **kw)
    return _with_sizes(comps, "component_id", "component_size")


def duplicate_question_clusters(post_links: DataFrame, posts: DataFrame, **kw) -> DataFrame:
    """``(post_id, cluster_id, cluster_size)`` for clusters of two or more duplicates."""
    edges = Scratch(posts.sparkSession, "post-links").write(
        kept_links(post_links, posts, link_type=3).where(F.col("src") != F.col("dst")))
    comps = connected_components(_ends(edges), edges, **kw)
    return _with_sizes(comps, "cluster_id", "cluster_size").where(F.col("cluster_size") >= 2)


def post_link_rank(post_links: DataFrame, posts: DataFrame, **kw) -> DataFrame:
    """``(post_id, rank)``: PageRank over the distinct directed post links.

    Vertices are the ends of every kept link (self-links included); edges are
    the distinct ordered pairs without self-links.
    """
    kept = Scratch(posts.sparkSession, "post-links").write(kept_links(post_links, posts))
    edges = kept.where(F.col("src") != F.col("dst")).distinct()
    ranks = pagerank(_ends(kept), edges, **kw)
    return ranks.select(F.col("vertex").alias("post_id"), "rank")


def _components_sql(link_filter: str, min_size: int, key: str, size: str) -> str:
    return f"""
WITH RECURSIVE kept AS (
    SELECT PostId AS a, RelatedPostId AS b FROM post_links
    WHERE {link_filter} PostId IN (SELECT Id FROM posts) AND RelatedPostId IN (SELECT Id FROM posts)),
edges AS (SELECT a AS src, b AS dst FROM kept WHERE a <> b UNION SELECT b, a FROM kept WHERE a <> b),
vertices AS (SELECT a AS v FROM kept UNION SELECT b FROM kept),
reach(v, r) AS (SELECT v, v FROM vertices UNION SELECT e.dst, reach.r FROM reach JOIN edges e ON e.src = reach.v),
comp AS (SELECT v, min(r) AS c FROM reach GROUP BY v),
sizes AS (SELECT c, count(*) AS n FROM comp GROUP BY c)
SELECT comp.v AS post_id, comp.c AS {key}, CAST(sizes.n AS BIGINT) AS {size}
FROM comp JOIN sizes ON sizes.c = comp.c WHERE sizes.n >= {min_size}
"""


# Reference SQL (DuckDB, recursive) over the raw tables.
POST_LINK_COMPONENTS_SQL = _components_sql("", 1, "component_id", "component_size")
DUPLICATE_QUESTION_CLUSTERS_SQL = _components_sql("LinkTypeId = 3 AND PostId <> RelatedPostId AND", 2,
                                                  "cluster_id", "cluster_size")
