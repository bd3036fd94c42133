"""Reference SQL for the running aggregates, over the whole raw tables (DuckDB)."""

from __future__ import annotations

from qavault.plans.analytics_sql import MOST_POPULAR_TAGS

STREAM_TAG_USAGE = MOST_POPULAR_TAGS.replace("ORDER BY usage_count DESC, tag_name LIMIT 10", "")

STREAM_POST_COMMENT_COUNTS = """
SELECT PostId AS post_id, CAST(count(*) AS BIGINT) AS comment_count,
       min(CreationDate) AS first_comment_at, max(CreationDate) AS last_comment_at
FROM comments WHERE PostId IN (SELECT Id FROM posts) GROUP BY PostId
"""
