"""Loads into an existing vault: late parents, replays, failures, and equality with a full refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qavault.operators.quality import IntegrityError
from qavault.plans.history import delta_load, incremental_load, latest_versions
from qavault.plans.model import HUB_TABLES, LINK_TABLES, MODEL_TABLES
from qavault.plans.refresh import full_refresh
from qavault.sources.raw import read_sources
from qavault.sources.store import VaultStore, new_vault_store

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)


def keys(store: VaultStore) -> dict:
    return {n: sorted(tuple(r) for r in store.read(n).drop("load_date", "source").collect()) for n in HUB_TABLES + LINK_TABLES}


def rows(store: VaultStore) -> dict:
    return {n: sorted(map(tuple, store.read(n).collect())) for n in MODEL_TABLES}


@pytest.fixture(scope="module")
def loaded(spark, odd):
    """Two exports of which the second holds only what the first lacks, and what the two together hold."""
    whole = dict(read_sources(spark, odd))
    store = new_vault_store(spark, "delta")
    late = {n: F.coalesce(F.col("Id") % 3 == 0, F.lit(False)) for n in whole}
    delta_load(store, {n: df.where(~late[n]) for n, df in whole.items()}, T1)
    delta_load(store, {n: df.where(late[n]) for n, df in whole.items()}, T2)
    return store, whole


def test_late_parents_are_linked(spark, loaded):
    store, whole = loaded
    fresh = new_vault_store(spark)
    full_refresh(fresh, whole, T2)
    assert keys(store) == keys(fresh)
    # a comment of the first export whose post came with the second
    found = store.read("link_post_comment").where(F.col("load_date") == F.lit(T2).cast("timestamp_ntz"))
    early = store.read("hub_comment").where(F.col("load_date") == F.lit(T1).cast("timestamp_ntz"))
    assert found.join(early, "comment_hk").count() > 0


def test_a_replay_adds_nothing_and_a_failure_changes_nothing(spark, loaded):
    store, whole = loaded
    before = rows(store)
    assert set(delta_load(VaultStore(spark, store.database), whole, T3).values()) == {0}
    # made up for the test: one user exported twice, with an id that is new
    twice = whole["users"].limit(1).withColumn("Id", F.lit(10**12))
    with pytest.raises(IntegrityError):
        delta_load(store, {"users": twice.unionByName(twice)}, T3)
    assert rows(VaultStore(spark, store.database)) == before


def test_only_changed_attributes_make_a_version(spark, loaded):
    store, whole = loaded
    posts = whole["posts"].withColumn("Score", F.col("Score") + (F.col("Id") % 10 == 0).cast("bigint"))
    added = delta_load(store, {"posts": posts}, T3)
    assert added.pop("sat_post") == posts.where("Id % 10 = 0").count()
    assert set(added.values()) == {0}


def test_versions_are_compared_without_their_texts(spark):
    store = new_vault_store(spark, "texts")

    def users(*rows):
        return (spark.createDataFrame(rows, "Id bigint, DisplayName string, Location string")
                .withColumn("LastAccessDate", F.lit("2024-01-01").cast("timestamp_ntz")))

    incremental_load(store, users((1, "ab", "c"), (2, "d", "e"), (3, "f", None)), T1)
    latest = latest_versions(store.read("sat_user"), "user_hk")
    assert "string" not in latest.schema["_latest"].dataType.simpleString()
    # the texts of user 1 are the same when put together
    export = users((1, "a", "bc"), (2, "d", "e"), (3, "f", None), (4, "g", "h"))
    assert incremental_load(store, export, T2) == {"hub_user": 1, "sat_user": 2}
    assert incremental_load(store, export, T3) == {"hub_user": 0, "sat_user": 0}
