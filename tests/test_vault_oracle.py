"""Vault loads, links and audits against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from duck_oracle import duck, rows_equal
from qavault import jobs
from qavault.plans import model_sql as M

CASES = {
    "load_tags": M.LOAD_TAGS,
    "load_users": M.LOAD_USERS,
    "load_posts": M.LOAD_POSTS,
    "load_comments": M.LOAD_COMMENTS,
    "load_badges": M.LOAD_BADGES,
    "load_votes": M.LOAD_VOTES,
    "load_post_links": M.LINK_POST_POST,
    "link_post_user": M.LINK_POST_USER,
    "link_post_comment": M.LINK_POST_COMMENT,
    "link_user_badge": M.LINK_USER_BADGE,
    "link_user_vote": M.LINK_USER_VOTE,
    "link_post_vote": M.LINK_POST_VOTE,
    "link_post_tag": M.LINK_POST_TAG,
    "link_user_comment": M.LINK_USER_COMMENT,
    "full_refresh_job": M.FULL_REFRESH,
    "full_refresh_extended": M.FULL_REFRESH_EXTENDED,
    "row_count_audit_job": M.ROW_COUNT_AUDIT,
    "constraint_check": M.CONSTRAINT_CHECK,
    "link_load_report_job": M.LINK_LOAD_REPORT,
    "staging_validation": M.STAGING_VALIDATION,
    "schema_verify_job": M.SCHEMA_VERIFY,
}


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cur = duck(folder).execute(CASES[name])
    want = cur.fetchall()
    assert list(df.columns) == [d[0] for d in cur.description]
    ok, why = rows_equal(got, want)
    assert ok, why
