"""Reference SQL for the source and sink jobs, over the raw export tables (DuckDB)."""

from __future__ import annotations

from qavault.plans.model_sql import LOAD_USERS
from qavault.sources.raw import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


CSV_ROUNDTRIP = f"""
SELECT Id, PostId, Score, {_na('Text')}, CreationDate, {_na('UserDisplayName')}, UserId FROM comments
"""

JDBC_ROUNDTRIP = LOAD_USERS

SQL_QUERY = """
WITH owned AS (
    SELECT OwnerUserId AS user_id, count(*) AS posts FROM posts
    WHERE OwnerUserId <> 0 AND OwnerUserId IN (SELECT Id FROM users) GROUP BY OwnerUserId)
SELECT u.Id AS user_business_key,
       coalesce(substring(trim(u.DisplayName, {ws}), 1, 40), '0') AS displayname, o.posts
FROM owned o JOIN users u ON u.Id = o.user_id
WHERE o.posts >= 3 ORDER BY o.posts DESC, u.Id LIMIT 20
"""

SQL_SHA256_FUNCTION = """
SELECT Id AS user_business_key, unhex(sha256(CAST(Id AS VARCHAR))) AS id_hash,
       unhex(sha256(DisplayName)) AS name_hash
FROM users
"""


def _with_ws(sql: str) -> str:
    from qavault.plans.analytics_sql import WS

    return sql.replace("{ws}", WS)


SQL_QUERY = _with_ws(SQL_QUERY)
