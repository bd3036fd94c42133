"""Reports on votes and badges, straight from the raw exports.

Both count per post or per user and badge before any join, so a post or user
with a large share of the rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qavault.functions.columns import strip_and_cap

VOTE_COUNTS = {"up_votes": 2, "down_votes": 3, "favourite_votes": 5, "bounty_starts": 8, "bounty_closes": 9}
BOUNTY_SUMS = {"bounty_offered": 8, "bounty_awarded": 9}
BADGE_CLASSES = {"gold": 1, "silver": 2, "bronze": 3}


def vote_type_summary(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Votes and bounties per type of post, also for types without votes; votes on absent posts are left out."""
    per_post = votes.groupBy(F.col("PostId").alias("Id")).agg(
        *[F.count_if(F.col("VoteTypeId") == kind).alias(name) for name, kind in VOTE_COUNTS.items()],
        *[F.sum(F.when(F.col("VoteTypeId") == kind, F.col("BountyAmount"))).alias(name) for name, kind in BOUNTY_SUMS.items()])
    return (posts.where(F.col("PostTypeId").isNotNull()).select("Id", F.col("PostTypeId").alias("post_type_id"))
            .join(per_post, "Id", "left").groupBy("post_type_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*VOTE_COUNTS, *BOUNTY_SUMS)]))


def badge_leaderboard(badges: DataFrame, users: DataFrame) -> DataFrame:
    """Every badge holder, ranked by number of awards and then of different badges; equals share a rank."""
    kinds = (badges.where("UserId <> 0")
             .groupBy("UserId", F.coalesce(strip_and_cap("Name", 50), F.lit("")).alias("name"), "Class", "TagBased")
             .agg(F.count(F.lit(1)).alias("n")))
    of = {name: F.col("Class") == number for name, number in BADGE_CLASSES.items()}
    holders = kinds.groupBy(F.col("UserId").alias("user_business_key")).agg(
        F.sum("n").alias("award_count"), F.count(F.lit(1)).alias("distinct_badges"),
        *[F.coalesce(F.sum(F.when(is_class, F.col("n"))), F.lit(0)).alias(f"{name}_awards") for name, is_class in of.items()],
        *[F.count_if(is_class).alias(f"{name}_badges") for name, is_class in of.items()])
    names = users.select(F.col("Id").alias("user_business_key"), F.coalesce(strip_and_cap("DisplayName", 40), F.lit("0")).alias("displayname"))
    known = holders.join(names, "user_business_key")
    # ranks are worked out over the distinct scores, of which there are few, not over all users
    score = ["award_count", "distinct_badges"]
    ahead = Window.orderBy(*[F.desc(c) for c in score]).rowsBetween(Window.unboundedPreceding, -1)
    ranks = known.groupBy(*score).agg(F.count(F.lit(1)).alias("_users")).select(
        *score, (F.coalesce(F.sum("_users").over(ahead), F.lit(0)) + 1).alias("rank"))
    return known.join(ranks, score).select(
        "rank", "user_business_key", "displayname", *score, *[f"{name}_{what}" for what in ("awards", "badges") for name in of])
