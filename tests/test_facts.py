"""The analytics give the same over a stored vault as over one planned from its exports."""

from __future__ import annotations

import datetime as dt

import pytest

from qavault import jobs
from qavault.plans import analytics as A
from qavault.plans.refresh import full_refresh
from qavault.sources.raw import read_sources
from qavault.sources.store import new_vault_store

T = dt.datetime(2025, 1, 1)
CASES = {
    "longest": A.users_with_longest_comments,
    "longest by author": lambda v: A.users_with_longest_comments(v, by="author"),
    "fastest": lambda v: A.fastest_commenters(v, clock="creationdate"),
    "fastest by author": lambda v: A.fastest_commenters(v, by="author", clock="creationdate"),
    "activity": A.active_vs_non_active_users,
    "activity by author": lambda v: A.active_vs_non_active_users(v, by="author"),
    "relationships": A.check_data_relationships,
    "engagement": lambda v: A.tag_engagement_analysis(v, None, clock="creationdate"),
}


@pytest.fixture(scope="module")
def vaults(spark, sf0001):
    store = new_vault_store(spark)
    full_refresh(store, read_sources(spark, sf0001), T, extended=True)
    return store.read_all(), jobs.lazy_vault(spark, sf0001, T, extended=True)


@pytest.mark.parametrize("name", CASES)
def test_stored_and_planned_vaults_agree(vaults, name):
    stored, planned = (sorted(map(tuple, CASES[name](v).collect())) for v in vaults)
    assert stored == planned and stored
