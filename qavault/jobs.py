"""Ready-to-run jobs: each takes a SparkSession and the folder of raw exports.

A job reads the raw tables it needs from ``folder`` (``{folder}/{table}.parquet``),
runs one operation of the library over them and returns the result as a
DataFrame. Jobs that write take their storage location from the session (see
``qavault.sources.store.work_root``) and return what they read back.

``LOAD_TIME`` is the load time stamped when the caller gives none; it is fixed
so that a rerun on the same input produces the same vault.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.operators import staging as S
from qavault.operators.quality import (
    constraint_violations,
    link_load_report,
    profile,
    require_no_violations,
    require_values,
    staging_violations,
)
from qavault.plans import analytics as A
from qavault.plans import community
from qavault.plans import post_graph as G
from qavault.plans import reports as R
from qavault.plans import trends
from qavault.plans.facts import ExportFacts
from qavault.plans.model import BUCKET_COLUMNS, MODEL_TABLES, build_vault, lazy_vault_tables, stage_sources
from qavault.plans.refresh import (
    HOT_SHARE,
    full_refresh,
    hub_with_satellite,
    load_entity,
    materialize_reports,
    row_count_audit,
    schema_verify,
    with_missing,
    write_checked,
)
from qavault.sources import jdbc as JD
from qavault.sources.jdbc import DERBY_DRIVER, derby_memory_url, write_table
from qavault.sources.raw import read_csv, read_csv_exports, read_sources, read_table, write_csv
from qavault.sources.sql import register_sha256, run_sql
from qavault.sources.store import Scratch, VaultStore, new_run_dir, new_vault_store
from qavault.streaming import loads as ST

LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def lazy_vault(spark: SparkSession, folder: str, load_date=LOAD_TIME, extended: bool = False):
    """The vault tables built lazily from the raw exports of ``folder``.

    Nothing is read until a result is computed, and then only the columns
    and tables that result needs.
    """
    sources = stage_sources(read_sources(spark, folder))
    vault = lazy_vault_tables(sources, load_date, extended=extended)
    vault.facts = ExportFacts(sources, load_date)
    return vault


def creation_times() -> dict:
    """Per-source load times equal to each row's creation time.

    Posts carry their creation time as export text; malformed text gives null.
    """
    return {
        "posts": lambda df: S.timestamp_lenient(df, ("CreationDate", "CreaionDate")),
        "comments": lambda df: S.timestamp_strict(df, "CreationDate"),
        "users": LOAD_TIME, "tags": LOAD_TIME, "badges": LOAD_TIME, "votes": LOAD_TIME,
        "post_links": LOAD_TIME,
    }


# ---- named analytics -------------------------------------------------------

def most_popular_tags(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return A.most_popular_tags(lazy_vault(spark, folder), limit)


def most_edited_posts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return A.most_edited_posts(lazy_vault(spark, folder), limit)


def users_with_longest_comments(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return A.users_with_longest_comments(lazy_vault(spark, folder), limit)


def fastest_commenters(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    vault = lazy_vault(spark, folder, creation_times())
    return A.fastest_commenters(vault, limit)


def response_time_minutes(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    vault = lazy_vault(spark, folder, creation_times())
    return A.response_time_minutes(vault, limit)


def active_vs_non_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return A.active_vs_non_active_users(lazy_vault(spark, folder))


def ratio_comments_upvotes(spark: SparkSession, folder: str) -> DataFrame:
    return A.ratio_comments_upvotes(lazy_vault(spark, folder))


def ratio_upvotes_edits(spark: SparkSession, folder: str) -> DataFrame:
    return A.ratio_upvotes_edits(lazy_vault(spark, folder))


def views_per_question_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return A.views_per_question_ratio(lazy_vault(spark, folder))


def inactive_tag_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return A.inactive_tag_ratio(lazy_vault(spark, folder))


def avg_view_to_answer_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_view_to_answer_ratio(lazy_vault(spark, folder))


def check_data_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return A.check_data_relationships(lazy_vault(spark, folder))


def tag_engagement_analysis(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    vault = lazy_vault(spark, folder, creation_times())
    return A.tag_engagement_analysis(vault, limit)


# ---- documented meanings ---------------------------------------------------

def inactive_tag_ratio_linked(spark: SparkSession, folder: str) -> DataFrame:
    return A.inactive_tag_ratio(lazy_vault(spark, folder, extended=True))


def longest_comments_by_author(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    vault = lazy_vault(spark, folder, extended=True)
    return A.users_with_longest_comments(vault, limit, by="author")


def fastest_commenters_event_time(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    vault = lazy_vault(spark, folder, extended=True)
    return A.fastest_commenters(vault, limit, by="author", clock="creationdate")


def user_activity_by_author(spark: SparkSession, folder: str) -> DataFrame:
    vault = lazy_vault(spark, folder, extended=True)
    return A.active_vs_non_active_users(vault, by="author")


# ---- dashboard tables ------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_summary(lazy_vault(spark, folder))


def activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.activity_distribution(A.active_vs_non_active_users(lazy_vault(spark, folder)))


def post_count_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.post_count_box_stats(A.active_vs_non_active_users(lazy_vault(spark, folder)))


def approx_post_count_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    activity = A.active_vs_non_active_users(lazy_vault(spark, folder))
    return R.post_count_box_stats(activity, approximate=True)


def approx_tag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    vault = lazy_vault(spark, folder)
    return R.approx_tag_engagement(vault)


def hub_hash_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.hub_hash_overlap(lazy_vault(spark, folder))


def vote_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Up, down, favourite and bounty votes per type of post."""
    return community.vote_type_summary(read_table(spark, folder, "posts"), read_table(spark, folder, "votes"))


def badge_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every badge holder with a rank and counts by class."""
    return community.badge_leaderboard(read_table(spark, folder, "badges"), read_table(spark, folder, "users"))


def post_activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly posts, comments and votes per tag with running totals."""
    return trends.post_activity_timeline(*[read_table(spark, folder, t) for t in ("posts", "comments", "votes")])


def tag_answer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Answered and accepted questions per tag and the median time to a first answer."""
    return trends.tag_answer_times(read_table(spark, folder, "posts"))


def tag_experts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The users per tag whose answers earned the highest total score."""
    return trends.tag_experts(read_table(spark, folder, "posts"), read_table(spark, folder, "users"), limit)


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the users who joined in a month that post or comment in each month after."""
    return trends.user_retention_cohorts(*[read_table(spark, folder, t) for t in ("users", "posts", "comments")])


# ---- loads and links -------------------------------------------------------

def _load(spark: SparkSession, folder: str, entity: str, links=(), load_date=LOAD_TIME,
          store: VaultStore | None = None) -> Mapping[str, DataFrame]:
    store = store or new_vault_store(spark)
    return load_entity(store, read_sources(spark, folder), load_date, entity, links)


def load_tags(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load the tag list into hub_tag and sat_tag; return the loaded rows."""
    return hub_with_satellite(_load(spark, folder, "tag", (), load_date), "tag")


def load_users(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load user accounts into hub_user and sat_user; return the loaded rows."""
    return hub_with_satellite(_load(spark, folder, "user", (), load_date), "user")


def load_posts(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load posts into hub_post and sat_post with the owner link; return the posts."""
    return hub_with_satellite(_load(spark, folder, "post", ("link_post_user",), load_date), "post")


def load_comments(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load comments (orphans kept) with the post-comment link; return the comments.

    A comment without a creation date fails the job before anything is written.
    """
    require_values(read_table(spark, folder, "comments"), "CreationDate")
    return hub_with_satellite(_load(spark, folder, "comment", ("link_post_comment",), load_date), "comment")


def load_badges(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load badge awards with the user-badge link; return the awards."""
    return hub_with_satellite(_load(spark, folder, "badge", ("link_user_badge",), load_date), "badge")


def load_votes(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load votes with the voter and post links; return the votes."""
    tables = _load(spark, folder, "vote", ("link_post_vote", "link_user_vote"), load_date)
    return hub_with_satellite(tables, "vote")


def load_post_links(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Load directed links between existing posts into link_post_post."""
    return _load(spark, folder, "", ("link_post_post",), load_date)["link_post_post"]


def _link(spark: SparkSession, folder: str, name: str, load_date=LOAD_TIME, extended: bool = False) -> DataFrame:
    store = new_vault_store(spark)
    tables = build_vault(read_sources(spark, folder), load_date, extended=extended, hot_share=HOT_SHARE,
                         only=[name])
    return write_checked(store, tables)[name]


def link_post_user(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_post_user")


def link_post_comment(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_post_comment")


def link_user_badge(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_user_badge")


def link_user_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_user_vote")


def link_post_vote(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_post_vote")


def link_post_tag(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_post_tag", extended=True)


def link_user_comment(spark: SparkSession, folder: str) -> DataFrame:
    return _link(spark, folder, "link_user_comment", extended=True)


# ---- whole vault -----------------------------------------------------------

def refreshed_store(spark: SparkSession, folder: str, load_date=LOAD_TIME, extended: bool = False) -> VaultStore:
    """A new store holding a freshly published vault of ``folder``'s exports."""
    store = new_vault_store(spark)
    full_refresh(store, read_sources(spark, folder), load_date, extended=extended)
    return store


def full_refresh_job(spark: SparkSession, folder: str, load_date=LOAD_TIME, buckets: int | None = None) -> DataFrame:
    """Replace the vault from the seven exports; row count of each of the 19 tables.

    With ``buckets`` the tables are written bucketed by hash key (see
    ``qavault.plans.model.BUCKET_COLUMNS``), so later joins on the keys need no
    shuffle.
    """
    store = new_vault_store(spark, buckets=buckets, bucket_by=BUCKET_COLUMNS if buckets else None)
    return full_refresh(store, read_sources(spark, folder), load_date)


def full_refresh_extended(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Full refresh with the post-tag link, the user-comment link and creation times."""
    store = new_vault_store(spark)
    return full_refresh(store, read_sources(spark, folder), load_date, extended=True)


def row_count_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the 19 model tables of a freshly published vault."""
    return row_count_audit(refreshed_store(spark, folder))


def constraint_check(spark: SparkSession, folder: str, load_date=LOAD_TIME) -> DataFrame:
    """Key, foreign-key and not-null violation counts of the vault built from ``folder``.

    The tables are written first and checked there, so the expensive build runs
    once. Any violation fails the job and removes them; without one they are
    published.
    """
    store = new_vault_store(spark)
    load, counts = store.write(build_vault(read_sources(spark, folder), load_date, hot_share=HOT_SHARE))
    try:
        found = require_no_violations(constraint_violations(store.written(load, counts)))
    except Exception:
        store.abandon(load, counts)
        raise
    store.publish(load, counts)
    return found


def link_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, missing, orphan and repeated source rows for each loaded link."""
    return link_load_report(read_sources(spark, folder))


def staging_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated ids, malformed post dates and over-long text in the exports.

    Fails when an id is null or repeated, so that no load starts from such exports.
    """
    found = Scratch(spark, "staging").write(staging_violations(read_sources(spark, folder)))
    require_no_violations(found.where(F.col("rule").isin("null_id", "repeated_id")))
    return found


def schema_verify_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which model tables exist after a full refresh (all of them)."""
    return schema_verify(refreshed_store(spark, folder))


def materialize_reports_job(spark: SparkSession, folder: str, database: str = "community_reports") -> DataFrame:
    """Compute the twelve analytics and store them as the tables of ``database``, in place of earlier ones.

    Posts and comments count as loaded when they were created: with one load
    time for all rows no comment would have a delay to report.
    """
    return materialize_reports(lazy_vault(spark, folder, creation_times()), VaultStore(spark, database))


def refresh_from_csv(spark: SparkSession, folder: str, database: str, load_date=LOAD_TIME) -> DataFrame:
    """Replace the vault in ``database`` from a folder of CSV exports, then open it anew and profile its columns."""
    full_refresh(VaultStore(spark, database), read_csv_exports(spark, folder), load_date)
    vault = VaultStore(spark, database)
    return profile({name: vault.read(name) for name in MODEL_TABLES})


# ---- post-link graph -------------------------------------------------------

def post_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of posts through the stored post links."""
    src = read_sources(spark, folder, ("post_links", "posts"))
    return G.post_link_components(src["post_links"], src["posts"])


def duplicate_question_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive clusters of posts marked as duplicates of one another."""
    src = read_sources(spark, folder, ("post_links", "posts"))
    return G.duplicate_question_clusters(src["post_links"], src["posts"])


def post_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of posts over the stored post links."""
    src = read_sources(spark, folder, ("post_links", "posts"))
    return G.post_link_rank(src["post_links"], src["posts"])


# ---- streaming -------------------------------------------------------------

def _stream_entity(spark: SparkSession, folder: str, entity: str, source: str, static: tuple[str, ...],
                   links: tuple[str, ...]) -> DataFrame:
    run = new_run_dir(spark, f"stream-{source}")
    src = read_sources(spark, folder, (source, *static))
    stream = ST.read_stream(spark, ST.stream_path(folder, source), src[source].schema,
                            ST.backlog_files_per_batch(src[source]))
    query = ST.stream_entity_load(stream, entity, {t: src[t] for t in static}, links,
                                  f"{run}/sink", f"{run}/checkpoint")
    ST.run_until_done(query)
    return ST.loaded_entity(spark, f"{run}/sink", entity)


def stream_comment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the comments export as a stream into hub, satellite and post link."""
    return _stream_entity(spark, folder, "comment", "comments", ("posts",), ("link_post_comment",))


def stream_vote_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the votes export as a stream into hub, satellite and both vote links."""
    return _stream_entity(spark, folder, "vote", "votes", ("posts", "users"), ("link_post_vote", "link_user_vote"))


def stream_post_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the posts export as a stream into hub, satellite and owner link."""
    return _stream_entity(spark, folder, "post", "posts", ("users",), ("link_post_user",))


def stream_tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Running tag usage counts over the posts export read as a stream."""
    run = new_run_dir(spark, "stream-tags")
    posts = read_table(spark, folder, "posts")
    stream = ST.read_stream(spark, ST.stream_path(folder, "posts"), posts.schema, ST.backlog_files_per_batch(posts))
    ST.run_until_done(ST.stream_tag_usage(stream, f"{run}/sink", f"{run}/checkpoint"))
    return ST.latest_values(spark, f"{run}/sink", "tag_name")


def stream_post_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-post comment count and first and last comment time over a comment stream."""
    run = new_run_dir(spark, "stream-comment-counts")
    src = read_sources(spark, folder, ("comments", "posts"))
    stream = ST.read_stream(spark, ST.stream_path(folder, "comments"), src["comments"].schema,
                            ST.backlog_files_per_batch(src["comments"]))
    ST.run_until_done(ST.stream_post_comment_counts(stream, src["posts"], f"{run}/sink", f"{run}/checkpoint"))
    return ST.latest_values(spark, f"{run}/sink", "post_id")


# ---- sources and sinks -----------------------------------------------------

COMMENT_CSV_COLUMNS = ("Text", "Id", "CreationDate", "PostId", "Score", "UserId", "UserDisplayName")
COMMENT_TYPES = {"Id": T.LongType(), "PostId": T.LongType(), "Score": T.LongType(), "UserId": T.LongType(),
                 "CreationDate": T.TimestampNTZType()}


def csv_roundtrip(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Write the comments export as headered CSV files and read it back by header name.

    A task reads a whole file, so by default there are as many files as the export has partitions, but two at least.
    """
    path = new_run_dir(spark, "csv") + "/comments"
    comments = read_table(spark, folder, "comments")
    if files is None and comments.rdd.getNumPartitions() < 2:
        files = 2
    write_csv(comments, path, COMMENT_CSV_COLUMNS, files)
    back = read_csv(spark, path, COMMENT_TYPES)
    return back.select("Id", "PostId", "Score", "Text", "CreationDate", "UserDisplayName", "UserId")


# Column widths of the user satellite in the database: twice the caps in code
# points, since the database counts UTF-16 units and a code point can take two.
USER_TEXT_LENGTHS = {"source": 255, "displayname": 80, "websiteurl": 400, "location": 200, "aboutme": 1600,
                     "profileimageurl": 400, "emailhash": 64}


def jdbc_roundtrip(spark: SparkSession, folder: str, url: str | None = None, partitions: int = 4,
                   load_date=LOAD_TIME) -> DataFrame:
    """Write hub_user and sat_user to a database and read them back in parallel ranges.

    Without ``url`` the database is an embedded in-memory Derby database of
    this JVM, so nothing outside the job's own process can reach it (on a
    cluster, pass the URL of a real database).
    """
    from uuid import uuid4

    url = url or derby_memory_url("vault_" + uuid4().hex[:12])
    props = {"driver": DERBY_DRIVER} if url.startswith("jdbc:derby:") else {}
    tables = build_vault(read_sources(spark, folder), load_date, only=["hub_user", "sat_user"])
    write_table(tables["hub_user"], url, "hub_user", props, USER_TEXT_LENGTHS)
    write_table(tables["sat_user"], url, "sat_user", props, USER_TEXT_LENGTHS)
    hub = JD.read_ranges(spark, url, "hub_user", "user_business_key", partitions, props)
    lo, hi = hub.agg(F.min("user_business_key"), F.max("user_business_key")).first()
    predicates = [f"user_hk IN (SELECT user_hk FROM hub_user WHERE {p})"
                  for p in JD.range_predicates(lo or 0, hi or 0, partitions, "user_business_key")]
    sat = JD.read_predicates(spark, url, "sat_user", predicates, props)
    return hub_with_satellite({"hub_user": hub, "sat_user": sat}, "user")


# A caller's query over the vault: a CTE and two bound parameters.
SQL_QUERY_EXAMPLE = """
WITH owned AS (
    SELECT user_hk, COUNT(*) AS posts FROM link_post_user GROUP BY user_hk
)
SELECT h.user_business_key, s.displayname, o.posts
FROM owned o
JOIN hub_user h ON h.user_hk = o.user_hk
JOIN sat_user s ON s.user_hk = o.user_hk
WHERE o.posts >= :min_posts
ORDER BY o.posts DESC, h.user_business_key
LIMIT :n
"""


def sql_query(spark: SparkSession, folder: str, query: str = SQL_QUERY_EXAMPLE,
              args: dict | None = None) -> DataFrame:
    """Run SQL with CTEs and bound parameters over the vault tables as named views."""
    vault = lazy_vault(spark, folder)
    return run_sql(spark, vault, query, args if args is not None else {"min_posts": 3, "n": 20})


def sql_sha256_function(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL ``sha256`` function and hash user ids and display names."""
    register_sha256(spark)
    users = read_table(spark, folder, "users")
    return spark.sql(
        "SELECT Id AS user_business_key, sha256(CAST(Id AS STRING)) AS id_hash, "
        "sha256(DisplayName) AS name_hash FROM {users}", users=users)


# ---- table operations ------------------------------------------------------

def table_scan(spark: SparkSession, folder: str, name: str = "hub_user", load_date=LOAD_TIME) -> DataFrame:
    """Every row of a published vault table (by default the user hub)."""
    store = new_vault_store(spark, "scan")
    load_entity(store, read_sources(spark, folder, ("users",)), load_date, "user")
    return store.read(name)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append badge satellite rows twice, in two column orders, to one table."""
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    sources = read_sources(spark, folder, ("badges",))
    store = new_vault_store(spark, "append")
    first = build_vault(with_missing(sources), t1, only=["sat_badge"])["sat_badge"]
    write_checked(store, {"sat_badge": first.select("badge_hk", "load_date", "name")})
    second = build_vault(with_missing(sources), t2, only=["sat_badge"])["sat_badge"]
    return store.append("sat_badge", second.select("name", "load_date", "badge_hk"))
