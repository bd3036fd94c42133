"""Jobs that must fail on bad exports, and reports that must not be empty."""

from __future__ import annotations

import pytest

from qavault import jobs
from qavault.operators.quality import IntegrityError
from qavault.sources.store import new_vault_store


def test_comment_without_a_date_fails_the_load(spark, tmp_path):
    spark.sql("SELECT 1L AS Id, CAST(NULL AS TIMESTAMP) AS CreationDate").write.parquet(str(tmp_path / "comments.parquet"))
    with pytest.raises(IntegrityError, match="CreationDate"):
        jobs.load_comments(spark, str(tmp_path))


def test_temporary_views_are_no_vault_tables(spark):
    store = new_vault_store(spark)
    spark.range(1).createOrReplaceTempView("sat_badge")
    try:
        assert "sat_badge" not in store.table_names()
    finally:
        spark.catalog.dropTempView("sat_badge")


def test_no_report_is_empty_and_a_rerun_replaces_all(spark, sf001, sf0001):
    counts = {r.report: r.row_count for r in jobs.materialize_reports_job(spark, sf001, "test_reports").collect()}
    assert len(counts) == 12 and all(counts.values())
    again = {r.report: r.row_count for r in jobs.materialize_reports_job(spark, sf0001, "test_reports").collect()}
    assert again["active_vs_non_active_users"] < counts["active_vs_non_active_users"]
    assert {n: spark.table(f"test_reports.{n}").count() for n in again} == again
