"""Reference SQL for the vault loads, links and audits, over the raw exports.

DuckDB SQL over views named after the raw tables. Hash keys are
``unhex(sha256(text))``; every load is stamped with the default load time of
``qavault.jobs`` (2025-01-01 00:00:00).
"""

from __future__ import annotations

from qavault.plans.analytics_sql import POST_TAG_PAIRS, POST_TIME, _clean

T = "TIMESTAMP '2025-01-01 00:00:00'"


def H(expr: str) -> str:
    return f"unhex(sha256(CAST({expr} AS VARCHAR)))"


def H2(a: str, b: str) -> str:
    return f"unhex(sha256(CAST({a} AS VARCHAR) || '_' || CAST({b} AS VARCHAR)))"


def _int(c: str) -> str:
    return f"CAST(coalesce({c}, 0) AS BIGINT)"


def _hub_sat(entity: str, table: str, source: str, attrs: str) -> str:
    return (f"SELECT {H('Id')} AS {entity}_hk, Id AS {entity}_business_key, {T} AS load_date, "
            f"'{source}' AS source, {attrs} FROM {table}")


LOAD_TAGS = _hub_sat("tag", "tags", "tags.csv", ", ".join([
    f"{_clean('TagName', 35, '')} AS tagname", f"{_int('Count')} AS count",
    f"{_int('ExcerptPostId')} AS excerptpostid", f"{_int('WikiPostId')} AS wikipostid"]))

LOAD_USERS = _hub_sat("user", "users", "users.csv", ", ".join([
    f"{_int('Reputation')} AS reputation", f"{_clean('DisplayName', 40, '0')} AS displayname",
    "LastAccessDate AS lastaccessdate", f"{_clean('WebsiteUrl', 200, '0')} AS websiteurl",
    f"{_clean('Location', 100, '0')} AS location", f"{_clean('AboutMe', 800, '0')} AS aboutme",
    f"{_int('Views')} AS views", f"{_int('UpVotes')} AS upvotes", f"{_int('DownVotes')} AS downvotes",
    f"{_int('AccountId')} AS accountid", f"{_clean('ProfileImageUrl', 200, '0')} AS profileimageurl",
    f"{_clean('EmailHash', 32, '0')} AS emailhash"]))

LOAD_POSTS = _hub_sat("post", "posts", "posts.csv", ", ".join([
    f"{_int('PostTypeId')} AS posttypeid", f"{_int('Score')} AS score", f"{_int('ViewCount')} AS viewcount",
    f"{_clean('Body', None, '')} AS body", f"{_clean('Title', 250, '')} AS title",
    f"{_clean('Tags', 250, '')} AS tags", f"{_int('AnswerCount')} AS answercount",
    f"{_int('CommentCount')} AS commentcount", f"{_int('FavoriteCount')} AS favoritecount",
    f"{_int('OwnerUserId')} AS owneruserid"]))

LOAD_COMMENTS = _hub_sat("comment", "comments", "comments.csv", ", ".join([
    f"{_int('Score')} AS score", f"{_clean('Text', 600, '')} AS text",
    f"{_clean('UserDisplayName', 30, '')} AS userdisplayname"]))

LOAD_BADGES = _hub_sat("badge", "badges", "badges.csv", f"{_clean('Name', 50, '')} AS name")

LOAD_VOTES = _hub_sat("vote", "votes", "votes.csv",
                      f"{_int('VoteTypeId')} AS votetypeid, {_int('BountyAmount')} AS bountyamount")

LINK_POST_USER = f"""
SELECT {H2('Id', 'OwnerUserId')} AS post_user_hk, {H('Id')} AS post_hk, {H('OwnerUserId')} AS user_hk,
       {T} AS load_date, 'posts.csv' AS source
FROM posts WHERE OwnerUserId IS NOT NULL AND OwnerUserId <> 0 AND OwnerUserId IN (SELECT Id FROM users)
"""

LINK_POST_COMMENT = f"""
SELECT {H2('PostId', 'Id')} AS post_comment_hk, {H('PostId')} AS post_hk, {H('Id')} AS comment_hk,
       {T} AS load_date, 'comments.csv' AS source
FROM comments WHERE PostId IS NOT NULL AND PostId <> 0 AND PostId IN (SELECT Id FROM posts)
"""

LINK_USER_BADGE = f"""
SELECT {H2('UserId', 'Id')} AS user_badge_hk, {H('UserId')} AS user_hk, {H('Id')} AS badge_hk,
       {T} AS load_date, 'badges.csv' AS source
FROM badges WHERE UserId IS NOT NULL AND UserId <> 0 AND UserId IN (SELECT Id FROM users)
"""

LINK_USER_VOTE = f"""
SELECT {H2('UserId', 'Id')} AS user_vote_hk, {H('UserId')} AS user_hk, {H('Id')} AS vote_hk,
       {T} AS load_date, 'votes.csv' AS source
FROM votes WHERE UserId IS NOT NULL AND UserId <> 0 AND UserId IN (SELECT Id FROM users)
"""

LINK_POST_VOTE = f"""
SELECT {H('PostId')} AS post_vote_hk, {H('Id')} AS vote_hk, {T} AS load_date, 'votes.csv' AS source
FROM votes WHERE PostId IN (SELECT Id FROM posts)
"""

LINK_POST_POST = f"""
SELECT {H2('a', 'b')} AS post_post_hk, {H('a')} AS source_post_hk, {H('b')} AS target_post_hk,
       {T} AS load_date, 'postLinks.csv' AS source
FROM (SELECT DISTINCT PostId AS a, RelatedPostId AS b FROM post_links
      WHERE PostId IN (SELECT Id FROM posts) AND RelatedPostId IN (SELECT Id FROM posts))
"""

LINK_POST_TAG = f"""
SELECT {H2('post_id', 'tag_id')} AS post_tag_hk, {H('post_id')} AS post_hk, {H('tag_id')} AS tag_hk,
       {T} AS load_date, 'posts.csv' AS source
FROM ({POST_TAG_PAIRS})
"""

LINK_USER_COMMENT = f"""
SELECT {H2('UserId', 'Id')} AS user_comment_hk, {H('UserId')} AS user_hk, {H('Id')} AS comment_hk,
       {T} AS load_date, 'comments.csv' AS source
FROM comments WHERE UserId IS NOT NULL AND UserId <> 0 AND UserId IN (SELECT Id FROM users)
"""

_COUNTS = [
    ("hub_user", "SELECT count(*) FROM users"),
    ("hub_post", "SELECT count(*) FROM posts"),
    ("hub_comment", "SELECT count(*) FROM comments"),
    ("hub_vote", "SELECT count(*) FROM votes"),
    ("hub_badge", "SELECT count(*) FROM badges"),
    ("hub_tag", "SELECT count(*) FROM tags"),
    ("sat_user", "SELECT count(*) FROM users"),
    ("sat_post", "SELECT count(*) FROM posts"),
    ("sat_comment", "SELECT count(*) FROM comments"),
    ("sat_vote", "SELECT count(*) FROM votes"),
    ("sat_badge", "SELECT count(*) FROM badges"),
    ("sat_tag", "SELECT count(*) FROM tags"),
    ("link_post_user", f"SELECT count(*) FROM ({LINK_POST_USER})"),
    ("link_post_comment", f"SELECT count(*) FROM ({LINK_POST_COMMENT})"),
    ("link_user_badge", f"SELECT count(*) FROM ({LINK_USER_BADGE})"),
    ("link_user_vote", f"SELECT count(*) FROM ({LINK_USER_VOTE})"),
    ("link_post_vote", f"SELECT count(*) FROM ({LINK_POST_VOTE})"),
    ("link_post_post", f"SELECT count(*) FROM ({LINK_POST_POST})"),
]


def _count_rows(items) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, CAST(({q}) AS BIGINT) AS row_count"
                                for n, q in items)


FULL_REFRESH = _count_rows(_COUNTS + [("link_post_tag", "SELECT 0")])
ROW_COUNT_AUDIT = FULL_REFRESH
FULL_REFRESH_EXTENDED = _count_rows(_COUNTS + [
    ("link_post_tag", f"SELECT count(*) FROM ({LINK_POST_TAG})"),
    ("link_user_comment", f"SELECT count(*) FROM ({LINK_USER_COMMENT})")])

_MODEL = [n for n, _ in _COUNTS] + ["link_post_tag"]

SCHEMA_VERIFY = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, true AS present" for n in _MODEL)


def _rules(name: str) -> list[str]:
    if name.startswith("hub_"):
        return ["primary_key", "not_null"]
    if name == "link_post_vote":
        return ["foreign_key", "not_null"]
    return ["primary_key", "foreign_key", "not_null"]


CONSTRAINT_CHECK = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{r}' AS rule, CAST(0 AS BIGINT) AS violations"
    for n in _MODEL for r in _rules(n))


def _link_report(name: str, table: str, checks: list[tuple[str, str, bool]], pairs: bool = False) -> str:
    """One report row; ``checks`` are (column, parent table, zero_is_missing)."""
    missing = " OR ".join(f"{c} IS NULL" + (f" OR {c} = 0" if z else "") for c, _, z in checks)
    orphan = " OR ".join(f"{c} NOT IN (SELECT Id FROM {p})" for c, p, _ in checks)
    kept_rows = f"count(*) FILTER (WHERE NOT ({missing}) AND NOT ({orphan}))"
    if pairs:
        kept = (f"(SELECT count(*) FROM (SELECT DISTINCT PostId, RelatedPostId FROM {table} "
                f"WHERE NOT ({missing}) AND NOT ({orphan})))")
    else:
        kept = kept_rows
    return f"""SELECT '{name}' AS link_name, CAST(count(*) AS BIGINT) AS input_rows,
       CAST({kept} AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT ({missing}) AND ({orphan})) AS BIGINT) AS orphan,
       CAST({kept_rows} - {kept} AS BIGINT) AS repeated
FROM {table}"""


LINK_LOAD_REPORT = "\nUNION ALL\n".join([
    _link_report("link_post_user", "posts", [("OwnerUserId", "users", True)]),
    _link_report("link_post_comment", "comments", [("PostId", "posts", True)]),
    _link_report("link_user_badge", "badges", [("UserId", "users", True)]),
    _link_report("link_user_vote", "votes", [("UserId", "users", True)]),
    _link_report("link_post_vote", "votes", [("PostId", "posts", False)]),
    _link_report("link_post_post", "post_links",
                 [("PostId", "posts", False), ("RelatedPostId", "posts", False)], pairs=True),
])

_CAPS = {
    "users": [("DisplayName", 40), ("WebsiteUrl", 200), ("Location", 100), ("AboutMe", 800),
              ("ProfileImageUrl", 200), ("EmailHash", 32)],
    "posts": [("Title", 250), ("Tags", 250)],
    "comments": [("Text", 600), ("UserDisplayName", 30)],
    "badges": [("Name", 50)],
    "tags": [("TagName", 35)],
}


def _staging() -> str:
    from qavault.plans.analytics_sql import WS

    parts = []
    for t in ("users", "posts", "comments", "badges", "votes", "tags"):
        parts.append(f"SELECT '{t}', 'Id', 'null_id', CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) FROM {t}")
        parts.append(f"SELECT '{t}', 'Id', 'repeated_id', CAST(coalesce(sum(n), 0) AS BIGINT) "
                     f"FROM (SELECT count(*) AS n FROM {t} WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1)")
        for c, cap in _CAPS.get(t, []):
            parts.append(f"SELECT '{t}', '{c}', 'too_long', "
                         f"CAST(count(*) FILTER (WHERE length(trim({c}, {WS})) > {cap}) AS BIGINT) FROM {t}")
    for c in ("CreaionDate", "LasActivityDate", "LastEditDate", "ClosedDate", "CommunityOwnedDate"):
        parsed = POST_TIME.replace("CreaionDate", c)
        parts.append(f"SELECT 'posts', '{c}', 'malformed_date', "
                     f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) FROM posts")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM ({body}) AS v(table_name, column_name, rule, violations)"


STAGING_VALIDATION = _staging()


TABLE_SCAN = f"SELECT {H('Id')} AS user_hk, Id AS user_business_key, {T} AS load_date, 'users.csv' AS source FROM users"

TABLE_APPEND = f"""
SELECT {H('Id')} AS badge_hk, TIMESTAMP '2024-01-01 00:00:00' AS load_date, {_clean('Name', 50, '')} AS name FROM badges
UNION ALL
SELECT {H('Id')} AS badge_hk, TIMESTAMP '2024-06-01 00:00:00' AS load_date, {_clean('Name', 50, '')} AS name FROM badges
"""
