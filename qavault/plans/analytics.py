"""The community analytics, over the vault tables.

Every function takes ``vault``, a mapping from vault table name to DataFrame
(a published vault read from storage, or the lazy tables of
``qavault.plans.model.build_vault``) and returns a DataFrame.

The queries keep the exact semantics of the warehouse they reproduce,
including its surprises: comments are credited to the owner of the post they
answer, "response time" is the gap between two load times, and the activity
query joins comment keys to user keys. Variants with the documented meaning
are offered next to them (``by="author"``, event-time clocks).

Three rewrites make them scale without changing any result:

* posts, comments and users come as facts (``qavault.plans.facts``), so a
  planned vault reads each comment once and joins on integer ids;
* comments are aggregated per post (count, sum, min, max) before any join
  that fans out, so a popular post or tag is one pre-aggregated row;
* business keys and display names are attached after the final aggregation,
  to one row per group instead of one row per comment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.functions.columns import epoch_micros, micros_between, round_mean_half_up
from qavault.plans.facts import facts_of
from qavault.sources.store import Scratch

Vault = Mapping[str, DataFrame]

MICROS = 1_000_000


def _check_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return limit


def tag_pieces(sat_post: DataFrame) -> DataFrame:
    """``post_hk`` and one ``tag_name`` per piece of each post's stored tags.

    Pieces are split at every ``><``; empty pieces are dropped before the
    leading and trailing ``<`` and ``>`` are stripped, so ``<>`` gives ''.
    """
    return (sat_post.where(F.col("tags") != "")
            .select("post_hk", F.explode(F.split("tags", "><")).alias("_piece"))
            .where(F.col("_piece") != "")
            .select("post_hk", F.btrim("_piece", F.lit("<>")).alias("tag_name")))


def post_tag_counts(sat_post: DataFrame, *extra: str) -> DataFrame:
    """One row per (post, distinct tag name) with ``pieces``, its repeat count.

    The de-duplication happens inside each row with array functions, so no
    shuffle is needed to make (post, tag) pairs unique.
    """
    raw = F.filter(F.split("tags", "><"), lambda p: p != "")
    cleaned = F.transform(raw, lambda p: F.btrim(p, F.lit("<>")))
    counted = F.transform(
        F.array_distinct(cleaned),
        lambda t: F.struct(t.alias("tag_name"),
                           F.size(F.filter(cleaned, lambda x: x == t)).cast("bigint").alias("pieces")))
    return (sat_post.where(F.col("tags") != "")
            .select("post_hk", *extra, F.explode(counted).alias("_t"))
            .select("post_hk", *extra, "_t.tag_name", "_t.pieces"))


def most_popular_tags(vault: Vault, limit: int = 10) -> DataFrame:
    """Tags by number of occurrences in posts' tag strings, most used first.

    A tag repeated in a post counts twice; the tag list is not consulted.
    Ties go to the smaller tag name.
    """
    limit = _check_limit(limit)
    return (tag_pieces(vault["sat_post"]).groupBy("tag_name")
            .agg(F.count(F.lit(1)).alias("usage_count"))
            .orderBy(F.col("usage_count").desc(), F.col("tag_name").asc())
            .limit(limit))


def most_edited_posts(vault: Vault, limit: int = 10) -> DataFrame:
    """Posts by number of owner links (labelled edits); every count is 1."""
    limit = _check_limit(limit)
    counts = vault["link_post_user"].groupBy("post_hk").agg(F.count(F.lit(1)).alias("edit_count"))
    return (counts.join(vault["hub_post"].select("post_hk", "post_business_key"), "post_hk")
            .select("post_business_key", "edit_count")
            .orderBy(F.col("edit_count").desc(), F.col("post_business_key").asc())
            .limit(limit))


def _users(vault: Vault, key: str) -> DataFrame:
    """Users with their key in the column ``key``."""
    return facts_of(vault).users().withColumnRenamed("user", key)


def _length_report(per_user: DataFrame, vault: Vault, limit: int, min_comments: int) -> DataFrame:
    return (per_user.where(F.col("_n") >= min_comments)
            .join(_users(vault, per_user.columns[0]), per_user.columns[0])
            .select("displayname",
                    F.col("_n").alias("total_comments"),
                    round_mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_comment_length"),
                    F.col("_max").cast("int").alias("longest_comment"),
                    F.col("_min").cast("int").alias("shortest_comment"),
                    F.col("_sum").cast("bigint").alias("total_characters"),
                    "user_business_key")
            .orderBy(F.col("avg_comment_length").desc(), F.col("user_business_key").asc())
            .limit(limit)
            .drop("user_business_key"))


def users_with_longest_comments(vault: Vault, limit: int = 10, by: str = "owner",
                                min_comments: int = 5) -> DataFrame:
    """Users whose comments are longest on average, with at least five comments.

    ``by="owner"`` credits each non-empty comment to the owner of its post, as
    the warehouse does; ``by="author"`` credits the writer, through
    ``link_user_comment``, counting only comments on known posts.
    """
    limit = _check_limit(limit)
    facts, length = facts_of(vault), F.length("text")
    if by not in ("owner", "author"):
        raise ValueError(f"by must be 'owner' or 'author', got {by!r}")
    comments = (facts.comments() if by == "owner" else facts.written_comments()).where(F.col("text") != "")
    # a popular post becomes one row before any join
    per_post = comments.groupBy("post", *(["author"] if by == "author" else [])).agg(
        F.count(F.lit(1)).alias("_pn"), F.sum(length).alias("_ps"), F.max(length).alias("_pmax"), F.min(length).alias("_pmin"))
    per_user = per_post.join(facts.posts().select("post", "owner"), "post").groupBy(by).agg(
        F.sum("_pn").alias("_n"), F.sum("_ps").alias("_sum"), F.max("_pmax").alias("_max"), F.min("_pmin").alias("_min"))
    return _length_report(per_user, vault, limit, min_comments)


def _delay_report(per_user: DataFrame, vault: Vault, limit: int) -> DataFrame:
    return (per_user.join(_users(vault, per_user.columns[0]), per_user.columns[0])
            .select("displayname",
                    F.col("_n").alias("total_comments"),
                    round_mean_half_up(F.col("_sum"), F.col("_n"), MICROS).alias("avg_response_time_seconds"),
                    (F.col("_min").cast("double") / MICROS).alias("fastest_response_seconds"),
                    (F.col("_max").cast("double") / MICROS).alias("slowest_response_seconds"),
                    "user_business_key")
            .orderBy(F.col("avg_response_time_seconds").asc(), F.col("user_business_key").asc())
            .limit(limit)
            .drop("user_business_key"))


def fastest_commenters(vault: Vault, limit: int = 10, by: str = "owner",
                       clock: str = "load_date") -> DataFrame:
    """Users whose posts (or, ``by="author"``, whose comments) come quickest.

    The delay is the comment's time minus its post's time in seconds; only
    strictly positive delays count. ``clock`` names the time column of
    ``sat_post`` and ``sat_comment``: ``load_date`` as the warehouse does, or
    ``creationdate`` in the extended vault.
    """
    limit = _check_limit(limit)
    if by not in ("owner", "author"):
        raise ValueError(f"by must be 'owner' or 'author', got {by!r}")
    facts = facts_of(vault)
    comments = (facts.comments(clock) if by == "owner" else facts.written_comments(clock)).withColumnRenamed("at", "_ct")
    posts = facts.posts(clock).select("post", "owner", F.col("at").alias("_pt"))
    # delays depend on the post's time, so comments meet their posts one by one; adaptive execution splits a popular post
    delays = (comments.join(posts, "post").where(F.col("_ct") > F.col("_pt"))
              .select(by, micros_between("_pt", "_ct").alias("_d")).where(F.col(by).isNotNull()))
    per_user = delays.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_d").cast("decimal(38,0)")).alias("_sum"),
        F.min("_d").alias("_min"), F.max("_d").alias("_max"))
    return _delay_report(per_user, vault, limit)


def response_time_minutes(vault: Vault, limit: int = 10, **kwargs) -> DataFrame:
    """``fastest_commenters`` plus the already rounded mean delay in minutes."""
    return fastest_commenters(vault, limit, **kwargs).withColumn(
        "avg_response_time_minutes", F.col("avg_response_time_seconds") / 60)


def active_vs_non_active_users(vault: Vault, by: str = "owner_key") -> DataFrame:
    """Every user labelled Active or Non-Active against the all-user means.

    ``post_count`` counts the user's owner links. ``comment_count`` by default
    reproduces the warehouse's join of comment keys to user keys: it is 1 when
    a linked comment has the same id as the user, else 0. ``by="author"``
    counts the comments the user wrote instead, orphans included.
    """
    facts = facts_of(vault)
    posts = facts.posts().groupBy(F.col("owner").alias("user")).agg(F.count(F.lit(1)).alias("post_count"))
    if by == "owner_key":
        # one row per comment, so the key is unique and the join cannot fan out
        comments = (facts.comments().select("post", F.col("comment").alias("user"), F.lit(1).cast("bigint").alias("comment_count"))
                    .join(facts.users().select("user"), "user", "left_semi").join(facts.posts().select("post"), "post", "left_semi").drop("post"))
    elif by == "author":
        comments = facts.written_comments().groupBy(F.col("author").alias("user")).agg(F.count(F.lit(1)).alias("comment_count"))
    else:
        raise ValueError(f"by must be 'owner_key' or 'author', got {by!r}")
    users = facts.users()
    # written once: the means need every user's counts before the first user can be labelled
    activity = Scratch(users.sparkSession, "activity").write(
        users.join(posts, "user", "left").join(comments, "user", "left")
        .select("user_business_key", "displayname",
                F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count"),
                F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count")))
    means = activity.agg(F.avg("post_count").alias("average_posts"),
                         F.avg("comment_count").alias("average_comments"))
    # ``means`` is one row by construction, so the cross join is a broadcast
    return (activity.crossJoin(F.broadcast(means))
            .select("user_business_key", "displayname", "post_count", "comment_count",
                    F.when((F.col("post_count") > F.col("average_posts"))
                           | (F.col("comment_count") > F.col("average_comments")), F.lit("Active"))
                    .otherwise(F.lit("Non-Active")).alias("activity_status"),
                    "average_posts", "average_comments")
            .orderBy((F.col("post_count") + F.col("comment_count")).desc(), F.col("user_business_key")))


def _ratio(total: str, count: str) -> Column:
    """``total / count`` as a double, 0 when ``count`` is 0."""
    return F.when(F.col(count) == 0, F.lit(0.0)).otherwise(F.col(total).cast("double") / F.col(count))


def ratio_comments_upvotes(vault: Vault) -> DataFrame:
    """Net post score per comment (labelled comments per upvote)."""
    n = vault["hub_comment"].agg(F.count(F.lit(1)).alias("comment_count"))
    s = vault["sat_post"].agg(F.sum("score").cast("bigint").alias("total_upvotes"))
    return n.crossJoin(s).select("comment_count", "total_upvotes",
                                 _ratio("total_upvotes", "comment_count").alias("ratio"))


def ratio_upvotes_edits(vault: Vault) -> DataFrame:
    """Net post score per owner link (labelled upvotes per edit)."""
    s = vault["sat_post"].agg(F.sum("score").cast("bigint").alias("total_upvotes"))
    n = vault["link_post_user"].agg(F.count(F.lit(1)).alias("total_edits"))
    return s.crossJoin(n).select("total_upvotes", "total_edits",
                                 _ratio("total_upvotes", "total_edits").alias("ratio"))


def views_per_question_ratio(vault: Vault) -> DataFrame:
    """Mean view count of posts with at least one answer, whatever their type."""
    return (vault["sat_post"].where(F.col("answercount") > 0)
            .agg(F.avg("viewcount").alias("average_views_per_question")))


def inactive_tag_ratio(vault: Vault) -> DataFrame:
    """Share of tags with no post-tag link (all of them in the plain vault)."""
    tags = vault["hub_tag"].select("tag_hk")
    inactive = tags.join(vault["link_post_tag"].select("tag_hk"), "tag_hk", "left_anti")
    a = inactive.agg(F.count(F.lit(1)).alias("inactive_tag_count"))
    t = tags.agg(F.count(F.lit(1)).alias("total_tag_count"))
    return a.crossJoin(t).select(
        "inactive_tag_count", "total_tag_count",
        F.try_divide(F.col("inactive_tag_count").cast("double"), F.col("total_tag_count")).alias("ratio"))


def avg_view_to_answer_ratio(vault: Vault) -> DataFrame:
    """Mean over answered posts of views divided by answers."""
    return vault["sat_post"].agg(
        F.avg(F.try_divide(F.col("viewcount").cast("double"),
                           F.when(F.col("answercount") != 0, F.col("answercount")))).alias("average"))


def check_data_relationships(vault: Vault) -> DataFrame:
    """Eight whole-vault counts of hubs, links and comment text.

    ``users_with_comments`` and ``actual_comments_with_links`` keep the
    warehouse's names; both count linked comments.
    """
    facts = facts_of(vault)
    # rows are counted per key before they meet the table it refers to, so each comment is read once and a popular post is one row
    per_post = facts.comments().groupBy("post").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("text") != "").alias("_texts"))
    comments = per_post.join(facts.posts().select("post", F.lit(True).alias("_known")), "post", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("comment_count"), F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0)).alias("_linked"),
        F.coalesce(F.sum("_texts"), F.lit(0)).alias("comments_with_text"))
    per_owner = facts.posts().groupBy(F.col("owner").alias("user")).agg(F.count(F.lit(1)).alias("_n"))
    posts = per_owner.join(facts.users().select("user", F.lit(True).alias("_known")), "user", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("post_count"), F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0)).alias("post_user_links"))
    users = vault["hub_user"].agg(F.count(F.lit(1)).alias("user_count"))
    return users.crossJoin(comments).crossJoin(posts).select(
        "user_count", "comment_count", "post_count", F.col("_linked").alias("post_comment_links"), "comments_with_text",
        F.col("_linked").alias("users_with_comments"), "post_user_links", F.col("_linked").alias("actual_comments_with_links"))


def comments_per_post(vault: Vault, clock: str = "load_date") -> DataFrame:
    """Per post with comments: ``_n`` comments and ``_ts``, the sum of their times.

    Times are microseconds since the epoch of the ``clock`` column, summed as
    decimals so that no total can overflow.
    """
    return (facts_of(vault).comments(clock).groupBy("post")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.count("at").alias("_nt"),
                 F.sum(epoch_micros("at").cast("decimal(38,0)")).alias("_ts")))


def tag_engagement_analysis(vault: Vault, limit: int | None = 10, clock: str = "load_date") -> DataFrame:
    """Per tag: posts, distinct comments, comments per post, mean comment delay.

    The mean delay runs over every (tag piece, comment) pair, so a tag repeated
    in a post counts that post's comments twice; negative delays count; it is
    rounded to 2 decimals in seconds, then divided by 60. Tags with the most
    comments come first, ties by tag name. ``limit=None`` keeps every tag.
    """
    posts = facts_of(vault).posts(clock).select(F.col("post").alias("post_hk"), "tags", F.col("at").alias("_pt"))
    per_post = comments_per_post(vault, clock).withColumnRenamed("post", "post_hk")
    joined = (post_tag_counts(posts, "_pt").join(per_post, "post_hk", "left")
              .select("tag_name", "pieces",
                      F.coalesce("_n", F.lit(0)).alias("_n"),
                      # pairs with a post time: every comment time is present
                      F.when(F.col("_pt").isNotNull(), F.coalesce("_nt", F.lit(0))).otherwise(F.lit(0)).alias("_np"),
                      F.when(F.col("_pt").isNotNull(),
                             F.coalesce("_ts", F.lit(0)) - F.coalesce("_nt", F.lit(0)).cast("decimal(38,0)")
                             * epoch_micros("_pt").cast("decimal(38,0)")).alias("_ds")))
    per_tag = joined.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("_n").cast("bigint").alias("comment_count"),
        F.sum(F.col("_np") * F.col("pieces")).alias("_pairs"),
        F.sum(F.col("_ds") * F.col("pieces")).alias("_delay"))
    out = (per_tag.select(
        "tag_name", "post_count", "comment_count",
        (F.col("comment_count").cast("double") / F.col("post_count")).alias("comments_per_post"),
        (round_mean_half_up(F.coalesce("_delay", F.lit(0)), F.col("_pairs"), MICROS) / 60)
        .alias("avg_response_time_minutes"))
        .orderBy(F.col("comment_count").desc(), F.col("tag_name").asc()))
    return out if limit is None else out.limit(_check_limit(limit))
