"""Each analytic against its reference SQL on DuckDB, on two sets of tables."""

from __future__ import annotations

import pytest

from duck_oracle import duck, rows_equal
from qavault import jobs
from qavault.plans import analytics_sql as Q
from qavault.plans import trends_sql as TR

CASES = {
    "most_popular_tags": Q.MOST_POPULAR_TAGS,
    "most_edited_posts": Q.MOST_EDITED_POSTS,
    "users_with_longest_comments": Q.USERS_WITH_LONGEST_COMMENTS,
    "fastest_commenters": Q.FASTEST_COMMENTERS,
    "response_time_minutes": Q.RESPONSE_TIME_MINUTES,
    "active_vs_non_active_users": Q.ACTIVE_VS_NON_ACTIVE_USERS,
    "ratio_comments_upvotes": Q.RATIO_COMMENTS_UPVOTES,
    "ratio_upvotes_edits": Q.RATIO_UPVOTES_EDITS,
    "views_per_question_ratio": Q.VIEWS_PER_QUESTION_RATIO,
    "inactive_tag_ratio": Q.INACTIVE_TAG_RATIO,
    "avg_view_to_answer_ratio": Q.AVG_VIEW_TO_ANSWER_RATIO,
    "check_data_relationships": Q.CHECK_DATA_RELATIONSHIPS,
    "tag_engagement_analysis": Q.TAG_ENGAGEMENT_ANALYSIS,
    "inactive_tag_ratio_linked": Q.INACTIVE_TAG_RATIO_LINKED,
    "longest_comments_by_author": Q.LONGEST_COMMENTS_BY_AUTHOR,
    "fastest_commenters_event_time": Q.FASTEST_COMMENTERS_EVENT_TIME,
    "user_activity_by_author": Q.USER_ACTIVITY_BY_AUTHOR,
    "kpi_summary": Q.KPI_SUMMARY,
    "activity_distribution": Q.ACTIVITY_DISTRIBUTION,
    "post_count_box_stats": Q.POST_COUNT_BOX_STATS,
    "hub_hash_overlap_audit": Q.HUB_HASH_OVERLAP_AUDIT,
    "post_activity_timeline": TR.POST_ACTIVITY_TIMELINE,
    "tag_answer_times": TR.TAG_ANSWER_TIMES,
    "tag_experts": TR.TAG_EXPERTS,
    "user_retention_cohorts": TR.USER_RETENTION_COHORTS,
}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    cur = con.execute(CASES[name])
    want = cur.fetchall()
    assert [c for c in df.columns] == [d[0] for d in cur.description]
    ok, why = rows_equal(got, want)
    assert ok, why
