"""Dashboard tables and audits built on the analytics.

These are the small result tables a BI tool reads: the headline KPI row, the
activity split and its box-plot statistics, approximate engagement counts for
very large inputs, and an audit of hash keys shared between hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qavault.functions.columns import round_mean_half_up
from qavault.plans.analytics import Vault, post_tag_counts
from qavault.plans.model import ENTITIES


def kpi_summary(vault: Vault) -> DataFrame:
    """One row: score per comment, score per owner link, mean views per answered post.

    Each figure is rounded from its exact quotient with halves away from zero
    (2, 2 and 0 decimals); a missing result is shown as 0.
    """
    comments = vault["hub_comment"].agg(F.count(F.lit(1)).alias("_c"))
    score = vault["sat_post"].agg(F.sum("score").alias("_s"))
    edits = vault["link_post_user"].agg(F.count(F.lit(1)).alias("_e"))
    views = (vault["sat_post"].where(F.col("answercount") > 0)
             .agg(F.sum("viewcount").alias("_v"), F.count(F.lit(1)).alias("_q")))

    def per(total: str, count: str, digits: int):
        return F.coalesce(F.when(F.col(count) == 0, F.lit(0.0))
                          .otherwise(round_mean_half_up(F.col(total), F.col(count), 1, digits)), F.lit(0.0))

    return (comments.crossJoin(score).crossJoin(edits).crossJoin(views)
            .select(per("_s", "_c", 2).alias("comments_per_upvote"),
                    per("_s", "_e", 2).alias("upvotes_per_edit"),
                    per("_v", "_q", 0).alias("avg_views_per_question")))


def activity_distribution(activity: DataFrame) -> DataFrame:
    """Users per activity status and each status's share of all users."""
    counts = activity.groupBy("activity_status").agg(F.count(F.lit(1)).alias("user_count"))
    total = activity.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("activity_status", "user_count",
                    (F.col("user_count").cast("double") / F.col("_total")).alias("share"))
            .orderBy("activity_status"))


def post_count_box_stats(activity: DataFrame, approximate: bool = False,
                         accuracy: int = 10_000) -> DataFrame:
    """Minimum, quartiles and maximum of ``post_count`` per activity status.

    The exact form interpolates linearly at position p*(n-1). Spark keeps one
    counter per distinct value, and post counts have few distinct values, so
    even the exact form needs little memory. ``approximate=True`` uses a
    quantile sketch whose rank error is at most ``1/accuracy`` and returns
    whole post counts.
    """
    pc = F.col("post_count")
    if approximate:
        q = F.percentile_approx(pc, [0.25, 0.5, 0.75], accuracy)
        cast = "bigint"
    else:
        q = F.percentile(pc, [0.25, 0.5, 0.75])
        cast = "double"
    return (activity.groupBy("activity_status")
            .agg(F.min(pc).alias("min_post_count"), q.alias("_q"), F.max(pc).alias("max_post_count"))
            .select("activity_status", "min_post_count",
                    F.col("_q")[0].cast(cast).alias("q1"), F.col("_q")[1].cast(cast).alias("median"),
                    F.col("_q")[2].cast(cast).alias("q3"), "max_post_count")
            .orderBy("activity_status"))


def approx_tag_engagement(vault: Vault, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct posts and distinct comments per tag, for every tag.

    Each post gets one HLL sketch of its comment keys; a tag's comment count
    is the union of the sketches of its posts, and its post count a sketch of
    its post keys. Sketches merge without shuffling comment rows per tag, so
    a hot tag costs one sketch per post. With ``lg_config_k=14`` the relative
    standard error is under 1%; small counts are exact.
    """
    per_post = (vault["link_post_comment"].groupBy("post_hk")
                .agg(F.hll_sketch_agg(F.hex("comment_hk"), lg_config_k).alias("_sk")))
    pairs = post_tag_counts(vault["sat_post"]).join(per_post, "post_hk", "left")
    return (pairs.groupBy("tag_name")
            .agg(F.hll_sketch_agg(F.hex("post_hk"), lg_config_k).alias("_p"),
                 F.hll_union_agg("_sk", True).alias("_c"))
            .select("tag_name",
                    F.hll_sketch_estimate("_p").cast("double").alias("approx_post_count"),
                    F.coalesce(F.hll_sketch_estimate("_c"), F.lit(0)).cast("double").alias("approx_comment_count")))


def hub_hash_overlap(vault: Vault) -> DataFrame:
    """Hash keys shared by each unordered pair of hubs (15 rows, zeros included).

    Keys carry no entity prefix, so two hubs share a key exactly when their
    sources share an id. One shuffle groups every hub key with a bit per hub
    it occurs in; each pair is then a conditional count over that result.
    """
    bits = None
    for i, e in enumerate(ENTITIES):
        part = vault[f"hub_{e}"].select(F.col(f"{e}_business_key").alias("_id"), F.lit(1 << i).alias("_bit"))
        bits = part if bits is None else bits.unionByName(part)
    masks = bits.groupBy("_id").agg(F.bit_or("_bit").alias("_m"))
    pairs = [(a, b) for i, a in enumerate(ENTITIES) for b in ENTITIES[i + 1:]]
    counts = masks.agg(*[
        F.count_if((F.col("_m").bitwiseAND(F.lit((1 << ENTITIES.index(a)) | (1 << ENTITIES.index(b))))
                    == F.lit((1 << ENTITIES.index(a)) | (1 << ENTITIES.index(b))))).alias(f"{a}__{b}")
        for a, b in pairs])
    stack = ", ".join(f"'hub_{a}', 'hub_{b}', `{a}__{b}`" for a, b in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) as (hub_a, hub_b, shared_keys)")
