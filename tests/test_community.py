"""Vote and badge reports, with answers worked out by hand, and the safety of shared stores."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qavault.plans import community
from qavault.sources.store import VaultStore, new_vault_store


def test_votes_per_post_type(spark):
    posts = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 5), (5, None)], "Id bigint, PostTypeId bigint")
    votes = spark.createDataFrame([(1, 2, None), (1, 2, None), (2, 3, None), (2, 8, 50), (2, 8, None), (3, 9, 70), (3, 16, None),
                                   (99, 2, None), (None, 2, None)], "PostId bigint, VoteTypeId bigint, BountyAmount bigint")
    assert sorted(map(tuple, community.vote_type_summary(posts, votes).collect())) == [
        (1, 2, 1, 0, 2, 0, 50, 0), (2, 0, 0, 0, 0, 1, 0, 70), (5, 0, 0, 0, 0, 0, 0, 0)]


def test_badge_holders_are_ranked(spark):
    users = spark.createDataFrame([(1, " Ann "), (2, None), (3, "Cy"), (4, "none")], "Id bigint, DisplayName string")
    badges = spark.createDataFrame(
        [(1, "a", 1, False), (1, "a ", 1, False), (2, "a", 1, False), (2, "b", 3, True), (3, "b", 3, True), (3, "c", 4, False),
         (0, "a", 1, False), (None, "a", 1, False), (9, "a", 1, False)], "UserId bigint, Name string, Class bigint, TagBased boolean")
    assert sorted(map(tuple, community.badge_leaderboard(badges, users).collect())) == [
        (1, 2, "0", 2, 2, 1, 0, 1, 1, 0, 1), (1, 3, "Cy", 2, 2, 0, 0, 1, 0, 0, 1), (3, 1, "Ann", 2, 1, 2, 0, 0, 1, 0, 0)]


def test_two_stores_on_one_database_keep_both_tables(spark):
    first = new_vault_store(spark)
    second = VaultStore(spark, first.database)
    early, _ = second.write({"b": spark.range(2)})
    later, _ = first.write({"a": spark.range(3)})
    first.publish(later, ["a"])
    assert second.read("b").count() == 0  # written, not yet published
    second.publish(early, ["b"])
    found = VaultStore(spark, first.database).read_all()
    assert {n: df.count() for n, df in found.items()} == {"a": 3, "b": 2}


def test_a_failed_write_leaves_no_files(spark):
    store = new_vault_store(spark)
    bad = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        store.write({"good": spark.range(3), "bad": bad})
    assert spark.table(f"{store.database}.good_rows").count() == 0
