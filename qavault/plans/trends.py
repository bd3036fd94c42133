"""Trends by tag and by cohort: monthly activity, answer times, experts and retention.

All four read the raw exports. Events are counted per post, or per user and
month, before they meet tags or users, so a popular post or a busy user costs
one row per month instead of one per event. A post's tags are de-duplicated
within its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qavault.functions.columns import epoch_micros, strip_and_cap
from qavault.operators import staging as S
from qavault.operators.joins import join_counted

CREATED = ("CreationDate", "CreaionDate")
EVENTS = ("post_count", "comment_count", "vote_count")
MINUTE = 60_000_000


def tag_names(tags: Column) -> Column:
    """The different tag names in a post's tag text, '' for an empty ``<>``; null without any text."""
    pieces = F.filter(F.split(strip_and_cap(tags, 250), "><"), lambda p: p != "")
    return F.array_distinct(F.transform(pieces, lambda p: F.btrim(p, F.lit("<>"))))


def month_of(time: Column) -> Column:
    """The first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def post_activity_timeline(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Posts, comments and votes per tag and month of the event, with running totals.

    Comments and votes count under the tags of their post, also when the
    post's own date is malformed; those on absent posts are left out.
    """
    def monthly(events: DataFrame, post: str, time: Column, kind: str) -> DataFrame:
        counts = (events.select(F.col(post).alias("Id"), month_of(time).alias("month")).where("Id IS NOT NULL AND month IS NOT NULL")
                  .groupBy("Id", "month").agg(F.count(F.lit(1)).alias("_n")))
        return counts.select("Id", "month", *[(F.col("_n") if k == kind else F.lit(0).cast("bigint")).alias(k) for k in EVENTS])

    events = (monthly(posts, "Id", S.timestamp_lenient(posts, CREATED), "post_count")
              .unionByName(monthly(comments, "PostId", F.col("CreationDate"), "comment_count"))
              .unionByName(monthly(votes, "PostId", F.col("CreationDate"), "vote_count")))
    tagged = posts.select("Id", tag_names(F.col("Tags")).alias("_tags")).where(F.size("_tags") > 0)
    per_month = (events.join(tagged, "Id").select(F.explode("_tags").alias("tag_name"), "month", *EVENTS)
                 .groupBy("tag_name", "month").agg(*[F.sum(k).alias(k) for k in EVENTS]))
    so_far = Window.partitionBy("tag_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select("*", *[F.sum(k).over(so_far).alias(f"total_{k.removesuffix('_count')}s") for k in EVENTS])


def median_by(values: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """The exact median of an integer column per group, as ``median``; the mean of the middle two for an even number.

    Values are counted in ranges of ``width`` first; only the ranges that hold
    the middle are looked at value by value, so no task holds a whole group.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.floor(F.col(value) / width).alias("_bucket")
    everything, before = Window.partitionBy(group), Window.partitionBy(group).rowsBetween(Window.unboundedPreceding, -1)
    # the two middle places, counted from 0, are one place for an odd number
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = (counted.groupBy(group, bucket).agg(F.sum("_n").alias("_m"))
              .select("*", F.sum("_m").over(everything).alias("_all"),
                      F.coalesce(F.sum("_m").over(before.orderBy("_bucket")), F.lit(0)).alias("_start"))
              .where((F.col("_start") <= high) & (F.col("_start") + F.col("_m") > low)))
    within = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = (counted.select("*", bucket).join(middle, [group, "_bucket"])
              .withColumn("_at", F.col("_start") + F.coalesce(F.sum("_n").over(within), F.lit(0))))
    here = [(F.col("_at") <= place) & (F.col("_at") + F.col("_n") > place) for place in (low, high)]
    return placed.groupBy(group).agg(
        (sum(F.sum(F.when(is_here, F.col(value)).otherwise(0)) for is_here in here) / 2).alias("median"))


def tag_answer_times(posts: DataFrame) -> DataFrame:
    """Per tag of a question: questions, answered and accepted ones, and the median minutes to the first answer."""
    asked, answer = F.col("PostTypeId") == 1, (F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()
    time = epoch_micros(S.timestamp_lenient(posts, CREATED))
    # a question and its accepted answer meet under the same pair of ids, so that one scan serves both
    pairs = (posts.where(asked | answer)
             .select(F.when(asked, F.col("Id")).otherwise(F.col("ParentId")).alias("question"),
                     F.when(asked, F.col("AcceptedAnswerId")).otherwise(F.col("Id")).alias("answer"),
                     F.when(asked, tag_names(F.col("Tags"))).alias("_tags"), F.when(asked, time).alias("_asked"),
                     F.when(answer, time).alias("_first"), asked.cast("int").alias("_question"), answer.cast("int").alias("_answered"))
             .groupBy("question", "answer")
             .agg(*[F.max(c).alias(c) for c in ("_tags", "_asked", "_question", "_answered")], F.min("_first").alias("_first")))
    tagged = (pairs.groupBy("question")
              .agg(F.max("_tags").alias("_tags"), F.max("_answered").alias("_answered"),
                   F.max(F.col("_question") * F.col("_answered")).alias("_accepted"), (F.min("_first") - F.max("_asked")).alias("_delay"))
              .select(F.explode("_tags").alias("tag_name"), "_answered", "_accepted", "_delay"))
    counts = tagged.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("question_count"), F.count_if(F.col("_answered") == 1).alias("answered_count"),
        F.count_if(F.col("_accepted") == 1).alias("accepted_count"))
    medians = median_by(tagged.where("_delay IS NOT NULL"), "tag_name", "_delay", MINUTE)
    return counts.join(medians, "tag_name", "left").select(
        *counts.columns, (F.col("median") / MINUTE).alias("median_first_answer_minutes"))


def tag_experts(posts: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` users per tag whose answers to its questions have the highest total score, ties by user id."""
    answers = (posts.where("PostTypeId = 2 AND ParentId IS NOT NULL AND OwnerUserId <> 0")
               .groupBy("ParentId", "OwnerUserId").agg(F.count(F.lit(1)).alias("_answers"), F.sum("Score").alias("_score")))
    per_question = answers.groupBy("ParentId").agg(F.count(F.lit(1)).alias("_n"))
    questions = (posts.where("PostTypeId = 1").select(F.col("Id").alias("ParentId"), tag_names(F.col("Tags")).alias("_tags"))
                 .where(F.size("_tags") > 0).join(per_question, "ParentId"))
    totals = (join_counted(answers, questions, "ParentId", posts.where("PostTypeId = 2").count())
              .select(F.explode("_tags").alias("tag_name"), F.col("OwnerUserId").alias("user_business_key"), "_answers", "_score")
              .groupBy("tag_name", "user_business_key")
              .agg(F.sum("_answers").alias("answer_count"), F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("total_score")))
    names = users.select(F.col("Id").alias("user_business_key"), F.coalesce(strip_and_cap("DisplayName", 40), F.lit("0")).alias("displayname"))
    best = Window.partitionBy("tag_name").orderBy(F.desc("total_score"), "user_business_key")
    return (totals.join(names, "user_business_key").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
            .select("tag_name", F.col("rank").cast("bigint").alias("rank"), "user_business_key", "displayname", "answer_count", "total_score"))


def user_retention_cohorts(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per month of joining and months since: how many of the users who joined then posted or commented."""
    joined = users.select("Id", month_of(F.col("CreationDate")).alias("cohort_month")).where("cohort_month IS NOT NULL")
    active = (posts.select(F.col("OwnerUserId").alias("Id"), month_of(S.timestamp_lenient(posts, CREATED)).alias("_month"))
              .unionByName(comments.select(F.col("UserId").alias("Id"), month_of(F.col("CreationDate")).alias("_month")))
              .where("Id <> 0 AND _month IS NOT NULL").distinct())
    since = ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")).cast("bigint")
    seen = (active.join(joined, "Id").where("_month >= cohort_month")
            .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users")))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return seen.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("active_share"))
