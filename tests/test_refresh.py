"""Full refresh: failures keep the previous vault; reruns and partitioning change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qavault.operators.quality import IntegrityError
from qavault.plans.model import MODEL_TABLES
from qavault.plans.refresh import full_refresh, row_count_audit
from qavault.sources.raw import read_sources
from qavault.sources.store import VaultStore, new_vault_store

T = dt.datetime(2025, 1, 1)


def _snapshot(store: VaultStore) -> dict:
    return {n: sorted(map(tuple, df.collect())) for n, df in store.read_all().items()}


def test_repeated_id_keeps_previous_vault(spark, sf0001):
    src = read_sources(spark, sf0001)
    store = new_vault_store(spark)
    full_refresh(store, src, T)
    before = _snapshot(store)
    bad = dict(src)
    # made up for the test: one user row exported twice
    bad["users"] = src["users"].unionByName(src["users"].limit(1))
    with pytest.raises(IntegrityError):
        full_refresh(store, bad, dt.datetime(2025, 2, 1))
    # a fresh reader of the same database sees the first vault, unchanged
    assert _snapshot(VaultStore(spark, store.database)) == before


def test_null_id_fails_before_publishing(spark, sf0001):
    src = dict(read_sources(spark, sf0001))
    # made up for the test: one vote loses its id
    src["votes"] = src["votes"].withColumn("Id", F.when(F.col("Id") == 1, None).otherwise(F.col("Id")))
    store = new_vault_store(spark)
    with pytest.raises(IntegrityError):
        full_refresh(store, src, T)
    assert all(df.isEmpty() for df in store.read_all().values())


def test_rerun_and_partitioning_give_the_same_vault(spark, sf0001):
    src = read_sources(spark, sf0001)
    a, b = new_vault_store(spark), new_vault_store(spark)
    full_refresh(a, src, T)
    shuffled = {k: v.repartition(7) for k, v in src.items()}
    full_refresh(b, shuffled, T)
    full_refresh(b, src, T)
    assert _snapshot(a) == _snapshot(b)
    assert [r.table_name for r in row_count_audit(a).collect()] == list(MODEL_TABLES)


def test_empty_exports(spark, sf0001):
    from qavault.plans import analytics as A
    src = {k: v.limit(0) for k, v in read_sources(spark, sf0001).items()}
    store = new_vault_store(spark)
    counts = {r.table_name: r.row_count for r in full_refresh(store, src, T).collect()}
    assert set(counts.values()) == {0}
    vault = store.read_all()
    assert A.ratio_comments_upvotes(vault).first().ratio == 0.0
    assert A.ratio_upvotes_edits(vault).first().ratio == 0.0
    assert A.views_per_question_ratio(vault).first()[0] is None
    assert A.avg_view_to_answer_ratio(vault).first()[0] is None
    assert A.inactive_tag_ratio(vault).first().ratio is None
    assert A.most_popular_tags(vault).count() == 0


def test_hot_key_path_gives_the_same_links(spark, sf001):
    from qavault.plans.model import LINK_TABLES, build_vault

    src = read_sources(spark, sf001)
    plain = build_vault(src, T, only=LINK_TABLES)
    # every key holding 0.5% of a link's rows takes the broadcast path
    split = build_vault(src, T, only=LINK_TABLES, hot_share=0.005, min_rows=0)
    for name in LINK_TABLES:
        assert sorted(map(tuple, plain[name].collect())) == sorted(map(tuple, split[name].collect())), name


def test_constraint_check_counts_orphans_exactly(spark):
    from qavault.operators.quality import constraint_violations
    from qavault.plans.model import table_rules

    # made-up keys: two hubs and a link whose rows are orphaned at one end,
    # the other end, or both, with one parent key holding most rows
    hub_a = spark.createDataFrame([(b"a1",), (b"a2",)], "post_hk binary")
    hub_b = spark.createDataFrame([(b"b%d" % i,) for i in range(10)], "vote_hk binary")
    rows = ([(b"a1", b"b%d" % i) for i in range(8)] + [(b"zz", b"b8"), (b"a2", b"yy"), (b"zz", b"xx")]
            + [(None, None), (None, b"b9")])
    link = spark.createDataFrame([(p, v, dt.datetime(2025, 1, 1), "votes.csv") for p, v in rows],
                                 "post_vote_hk binary, vote_hk binary, load_date timestamp_ntz, source string")
    tables = {"hub_post": hub_a, "hub_vote": hub_b, "link_post_vote": link}
    got = {(r.table_name, r.rule): r.violations for r in constraint_violations(tables, table_rules).collect()}
    assert got[("link_post_vote", "foreign_key")] == 5
    assert got[("link_post_vote", "not_null")] == 2
    assert got[("hub_post", "primary_key")] == 0


def test_refresh_from_csv_exports(spark, sf0001, tmp_path):
    from qavault.sources.raw import RAW_TABLES, read_csv, write_csv

    src = read_sources(spark, sf0001)
    csv = {}
    for name in RAW_TABLES:
        path = str(tmp_path / name)
        df = src[name]
        # a different column order than the Parquet export: columns bind by header name
        write_csv(df, path, list(reversed(df.columns)), files=2)
        csv[name] = read_csv(spark, path)
    a, b = new_vault_store(spark), new_vault_store(spark)
    from_parquet = {r.table_name: r.row_count for r in full_refresh(a, src, T).collect()}
    from_csv = {r.table_name: r.row_count for r in full_refresh(b, csv, T).collect()}
    assert from_csv == from_parquet
    for hub in ("hub_user", "hub_post", "hub_comment"):
        assert sorted(map(tuple, a.read(hub).collect())) == sorted(map(tuple, b.read(hub).collect()))
    # numbers survive the text round trip
    left = a.read("sat_post").select("post_hk", "score", "viewcount", "owneruserid")
    right = b.read("sat_post").select("post_hk", "score", "viewcount", "owneruserid")
    assert left.exceptAll(right).count() == 0


def test_bucketed_store_gives_the_same_vault_and_local_joins(spark, sf0001):
    from qavault.plans import analytics as A
    from qavault.plans.model import BUCKET_COLUMNS

    src = read_sources(spark, sf0001)
    plain, bucketed = new_vault_store(spark), new_vault_store(spark, buckets=4, bucket_by=BUCKET_COLUMNS)
    full_refresh(plain, src, T)
    counts = {r.table_name: r.row_count for r in full_refresh(bucketed, src, T).collect()}
    assert counts == {r.table_name: r.row_count for r in row_count_audit(plain).collect()}
    assert _snapshot(plain) == _snapshot(bucketed)
    vault = bucketed.read_all()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for left, right, key in (("hub_user", "sat_user", "user_hk"),
                                 ("sat_comment", "link_post_comment", "comment_hk")):
            plan = vault[left].join(vault[right], key)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = sorted(map(tuple, A.users_with_longest_comments(plain.read_all()).collect()))
    assert sorted(map(tuple, A.users_with_longest_comments(vault).collect())) == want
    # a failed load on a bucketed store also leaves the published vault as it was
    bad = dict(src)
    # made up for the test: one tag row exported twice
    bad["tags"] = src["tags"].unionByName(src["tags"].limit(1))
    with pytest.raises(IntegrityError):
        full_refresh(bucketed, bad, T)
    assert _snapshot(bucketed) == _snapshot(plain)


def test_refresh_job_with_buckets(spark, sf0001):
    from qavault import jobs

    plain = {r.table_name: r.row_count for r in jobs.full_refresh_job(spark, sf0001).collect()}
    bucketed = {r.table_name: r.row_count for r in jobs.full_refresh_job(spark, sf0001, buckets=2).collect()}
    assert plain == bucketed
