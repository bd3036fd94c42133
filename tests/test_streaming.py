"""Streaming loads: any split into batches, restarts and replays load each row once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qavault import jobs
from qavault.plans import analytics_sql as Q
from qavault.sources.raw import read_sources
from qavault.sources.store import work_root
from qavault.streaming import loads as ST
from duck_oracle import duck, rows_equal


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(folder)


def _forget_last_batch(checkpoint):
    """Remove the commit record of the last batch, as if the query stopped before it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _entity_rows(df, entity):
    return sorted(tuple(r) for r in df.drop("load_date").collect())


def test_comment_stream_restart_and_replay(spark, sf001):
    src = read_sources(spark, sf001, ("comments", "posts"))
    run = tempfile.mkdtemp(prefix="stream-test-")
    first, second = src["comments"].randomSplit([0.5, 0.5], seed=3)
    inbox = os.path.join(run, "inbox")
    _split(first, os.path.join(inbox, "a"), 2, 1)
    sink, ck = os.path.join(run, "sink"), os.path.join(run, "ck")
    schema = src["comments"].schema

    def run_once():
        stream = ST.read_stream(spark, inbox + "/*", schema, files_per_batch=1)
        q = ST.stream_entity_load(stream, "comment", {"posts": src["posts"]}, ["link_post_comment"], sink, ck)
        ST.run_until_done(q)

    run_once()
    _split(second, os.path.join(inbox, "b"), 2, 2)
    run_once()
    # forget that the last batch finished: the restart must replay it without doubling it
    _forget_last_batch(ck)
    run_once()

    want = jobs.load_comments(spark, sf001)
    got = ST.loaded_entity(spark, sink, "comment")
    assert got.count() == src["comments"].count()
    assert _entity_rows(got, "comment") == _entity_rows(want, "comment")
    link = ST.read_sink_table(spark, sink, "link_post_comment").drop("load_date")
    want_link = jobs.link_post_comment(spark, sf001).drop("load_date")
    assert sorted(map(tuple, link.collect())) == sorted(map(tuple, want_link.collect()))


def test_vote_stream_matches_batch_load(spark, sf001):
    src = read_sources(spark, sf001, ("votes", "posts", "users"))
    run = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(run, "inbox")
    _split(src["votes"], inbox, 3, 5)
    sink, ck = os.path.join(run, "sink"), os.path.join(run, "ck")
    stream = ST.read_stream(spark, inbox, src["votes"].schema, files_per_batch=1)
    ST.run_until_done(ST.stream_entity_load(stream, "vote", {"posts": src["posts"], "users": src["users"]},
                                            ["link_post_vote", "link_user_vote"], sink, ck))
    got = ST.loaded_entity(spark, sink, "vote")
    assert _entity_rows(got, "vote") == _entity_rows(jobs.load_votes(spark, sf001), "vote")
    for link in ("link_post_vote", "link_user_vote"):
        streamed = ST.read_sink_table(spark, sink, link).drop("load_date")
        batch = getattr(jobs, link)(spark, sf001).drop("load_date")
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_running_counts_survive_restart(spark, odd):
    src = read_sources(spark, odd, ("comments", "posts"))
    run = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(run, "inbox")
    first, second = src["comments"].randomSplit([0.3, 0.7], seed=9)
    _split(first, os.path.join(inbox, "a"), 2, 1)
    sink, ck = os.path.join(run, "sink"), os.path.join(run, "ck")

    def run_once():
        stream = ST.read_stream(spark, inbox + "/*", src["comments"].schema, files_per_batch=1)
        ST.run_until_done(ST.stream_post_comment_counts(stream, src["posts"], sink, ck))

    run_once()
    _split(second, os.path.join(inbox, "b"), 3, 2)
    run_once()
    _forget_last_batch(ck)
    run_once()
    got = [tuple(r) for r in ST.latest_values(spark, sink, "post_id").collect()]
    want = duck(odd).execute(STREAM_POST_COMMENT_COUNTS).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, why


STREAM_POST_COMMENT_COUNTS = """
SELECT PostId AS post_id, count(*) AS comment_count, min(CreationDate) AS first_comment_at,
       max(CreationDate) AS last_comment_at
FROM comments WHERE PostId IN (SELECT Id FROM posts) GROUP BY PostId
"""


def test_tag_usage_stream(spark, odd):
    posts = read_sources(spark, odd, ("posts",))["posts"]
    run = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(run, "inbox")
    _split(posts, inbox, 4, 4)
    stream = ST.read_stream(spark, inbox, posts.schema, files_per_batch=1)
    sink, ck = os.path.join(run, "sink"), os.path.join(run, "ck")
    ST.run_until_done(ST.stream_tag_usage(stream, sink, ck))
    got = [tuple(r) for r in ST.latest_values(spark, sink, "tag_name").collect()]
    want = duck(odd).execute(Q.MOST_POPULAR_TAGS.replace("LIMIT 10", "")).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, why


@pytest.mark.parametrize("job, source", [
    (jobs.stream_tag_usage, "posts"),
    (jobs.stream_post_comment_counts, "comments"),
    (jobs.stream_vote_load, "votes"),
    (jobs.stream_post_load, "posts"),
    (jobs.stream_comment_load, "comments"),
])
def test_many_files_make_few_batches(spark, sf0001, tmp_path, job, source):
    for name, df in read_sources(spark, sf0001, ("posts", "users", "comments", "votes")).items():
        df.repartition(9 if name == source else 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    got = job(spark, str(tmp_path)).drop("load_date")
    (run,) = set(os.listdir(root)) - before
    batches = [b for b in os.listdir(os.path.join(root, run, "checkpoint", "commits")) if b.isdigit()]
    assert 1 < len(batches) <= ST.BACKLOG_BATCHES
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, job(spark, sf0001).drop("load_date").collect()))
