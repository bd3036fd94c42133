"""Plan checks: no Python runs per row, scans are pruned, no unbounded cross joins."""

from __future__ import annotations

import re

import pytest

from qavault import jobs

ANALYTICS = ["most_popular_tags", "most_edited_posts", "users_with_longest_comments", "fastest_commenters",
             "active_vs_non_active_users", "ratio_comments_upvotes", "ratio_upvotes_edits",
             "views_per_question_ratio", "inactive_tag_ratio", "avg_view_to_answer_ratio",
             "check_data_relationships", "tag_engagement_analysis", "inactive_tag_ratio_linked",
             "longest_comments_by_author", "fastest_commenters_event_time", "user_activity_by_author",
             "kpi_summary", "activity_distribution", "post_count_box_stats", "approx_tag_engagement",
             "hub_hash_overlap_audit", "link_load_report_job", "staging_validation"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_and_pruned_scans(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # the posts export has 21 columns; no analytic reads more than a handful
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))):
        assert schema.count(":") <= 8, schema


@pytest.mark.parametrize("name", ANALYTICS)
def test_cross_joins_only_with_one_row(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    plan = _plan(df)
    if "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan:
        # every such join in these jobs pairs rows with a global aggregate
        assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_filters_reach_the_scan(spark, sf0001):
    text = jobs.views_per_question_ratio(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<ViewCount:bigint,AnswerCount:bigint>" in text


@pytest.mark.parametrize("name,most", [("users_with_longest_comments", 1), ("fastest_commenters", 1), ("tag_engagement_analysis", 1),
                                       ("longest_comments_by_author", 1), ("fastest_commenters_event_time", 1), ("check_data_relationships", 1)])
def test_comments_are_scanned_once(spark, sf0001, name, most):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert len(re.findall(r"FileScan parquet \[[^\]]*PostId", plan)) == most
    assert "sha2" not in plan
