"""Reference SQL for the analytics, written over the raw export tables.

Each constant states, in plain DuckDB SQL over views named after the raw
tables (``users``, ``posts``, ``comments``, ``votes``, ``badges``, ``tags``,
``post_links``), what one analytic returns. It uses business keys and the
straightforward join shape, so comparing it with the Spark query also checks
the rewrites the Spark query makes (hash-key joins, aggregation before joins).

Means rounded to two decimals use exact integer arithmetic:
``sign(S) * ((200 * |S| + N) // (2 * N)) / 100`` for the mean of ``S / N``.
"""

from __future__ import annotations

from qavault.functions.columns import WHITESPACE

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _clean(expr: str, cap: int | None, default: str) -> str:
    body = f"trim({expr}, {WS})"
    if cap is not None:
        body = f"substring({body}, 1, {cap})"
    return f"coalesce({body}, '{default}')"


def _round2(total: str, count: str, scale: int = 1) -> str:
    s = f"CAST({total} AS HUGEINT)"
    d = f"(CAST({count} AS HUGEINT) * {scale})"
    return f"CAST(sign({s}) * ((200 * abs({s}) + {d}) // (2 * {d})) AS DOUBLE) / 100"


POST_TIME = ("CASE WHEN regexp_full_match(CreaionDate, "
             "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') "
             "THEN TRY_CAST(replace(CreaionDate, 'T', ' ') AS TIMESTAMP) END")

USER_NAMES = f"SELECT Id, {_clean('DisplayName', 40, '0')} AS displayname FROM users"
OWNED_POSTS = ("SELECT Id AS post_id, OwnerUserId AS user_id FROM posts "
               "WHERE OwnerUserId IS NOT NULL AND OwnerUserId <> 0 AND OwnerUserId IN (SELECT Id FROM users)")
LINKED_COMMENTS = ("SELECT * FROM comments WHERE PostId IS NOT NULL AND PostId <> 0 "
                   "AND PostId IN (SELECT Id FROM posts)")
TAG_PIECES = f"""
    SELECT Id AS post_id, trim(piece, '<>') AS tag_name, post_time FROM (
        SELECT Id, post_time, unnest(string_split(tags, '><')) AS piece
        FROM (SELECT Id, {POST_TIME} AS post_time, {_clean('Tags', 250, '')} AS tags FROM posts)
        WHERE tags <> '')
    WHERE piece <> ''"""

MOST_POPULAR_TAGS = f"""
WITH pieces AS ({TAG_PIECES})
SELECT tag_name, CAST(count(*) AS BIGINT) AS usage_count
FROM pieces GROUP BY tag_name
ORDER BY usage_count DESC, tag_name LIMIT 10
"""

MOST_EDITED_POSTS = f"""
WITH links AS ({OWNED_POSTS})
SELECT post_id AS post_business_key, CAST(count(*) AS BIGINT) AS edit_count
FROM links GROUP BY post_id
ORDER BY edit_count DESC, post_business_key LIMIT 10
"""


def _longest(credit_join: str, min_comments: int = 5) -> str:
    return f"""
WITH names AS ({USER_NAMES}),
texts AS (SELECT Id, PostId, UserId, length({_clean('Text', 600, '')}) AS len FROM comments),
credited AS ({credit_join})
SELECT n.displayname, CAST(count(*) AS BIGINT) AS total_comments,
       {_round2('sum(c.len)', 'count(*)')} AS avg_comment_length,
       CAST(max(c.len) AS INTEGER) AS longest_comment, CAST(min(c.len) AS INTEGER) AS shortest_comment,
       CAST(sum(c.len) AS BIGINT) AS total_characters
FROM credited c JOIN names n ON n.Id = c.user_id
GROUP BY n.Id, n.displayname HAVING count(*) >= {min_comments}
ORDER BY avg_comment_length DESC, n.Id LIMIT 10
"""


USERS_WITH_LONGEST_COMMENTS = _longest(f"""
    SELECT o.user_id, t.len FROM texts t JOIN ({OWNED_POSTS}) o ON o.post_id = t.PostId
    WHERE t.len > 0 AND t.PostId <> 0""")

LONGEST_COMMENTS_BY_AUTHOR = _longest("""
    SELECT t.UserId AS user_id, t.len FROM texts t
    WHERE t.len > 0 AND t.UserId <> 0 AND t.UserId IN (SELECT Id FROM users)
      AND t.PostId <> 0 AND t.PostId IN (SELECT Id FROM posts)""")


def _fastest(credit_join: str) -> str:
    return f"""
WITH names AS ({USER_NAMES}),
post_times AS (SELECT Id, OwnerUserId, {POST_TIME} AS post_time FROM posts),
delays AS ({credit_join})
SELECT n.displayname, CAST(count(*) AS BIGINT) AS total_comments,
       {_round2('sum(d.us)', 'count(*)', 1_000_000)} AS avg_response_time_seconds,
       min(d.us) / 1000000.0 AS fastest_response_seconds,
       max(d.us) / 1000000.0 AS slowest_response_seconds
FROM delays d JOIN names n ON n.Id = d.user_id
GROUP BY n.Id, n.displayname
ORDER BY avg_response_time_seconds, n.Id LIMIT 10
"""


FASTEST_COMMENTERS = _fastest(f"""
    SELECT o.user_id, date_diff('microsecond', p.post_time, c.CreationDate) AS us
    FROM comments c JOIN post_times p ON p.Id = c.PostId
    JOIN ({OWNED_POSTS}) o ON o.post_id = p.Id
    WHERE c.PostId <> 0 AND c.CreationDate > p.post_time""")

FASTEST_COMMENTERS_EVENT_TIME = _fastest("""
    SELECT c.UserId AS user_id, date_diff('microsecond', p.post_time, c.CreationDate) AS us
    FROM comments c JOIN post_times p ON p.Id = c.PostId
    WHERE c.PostId <> 0 AND c.UserId <> 0 AND c.UserId IN (SELECT Id FROM users)
      AND c.CreationDate > p.post_time""")

RESPONSE_TIME_MINUTES = f"""
SELECT *, avg_response_time_seconds / 60 AS avg_response_time_minutes FROM ({FASTEST_COMMENTERS})
ORDER BY avg_response_time_seconds
"""


def _activity(comment_counts: str) -> str:
    return f"""
WITH names AS ({USER_NAMES}),
pc AS (SELECT user_id, count(*) AS n FROM ({OWNED_POSTS}) GROUP BY user_id),
cc AS ({comment_counts}),
a AS (SELECT u.Id AS user_business_key, u.displayname,
             CAST(coalesce(pc.n, 0) AS BIGINT) AS post_count,
             CAST(coalesce(cc.n, 0) AS BIGINT) AS comment_count
      FROM names u LEFT JOIN pc ON pc.user_id = u.Id LEFT JOIN cc ON cc.user_id = u.Id),
m AS (SELECT avg(post_count) AS average_posts, avg(comment_count) AS average_comments FROM a)
SELECT a.user_business_key, a.displayname, a.post_count, a.comment_count,
       CASE WHEN a.post_count > m.average_posts OR a.comment_count > m.average_comments
            THEN 'Active' ELSE 'Non-Active' END AS activity_status,
       m.average_posts, m.average_comments
FROM a CROSS JOIN m
"""


ACTIVE_VS_NON_ACTIVE_USERS = _activity(f"SELECT Id AS user_id, 1 AS n FROM ({LINKED_COMMENTS})")
USER_ACTIVITY_BY_AUTHOR = _activity(
    "SELECT UserId AS user_id, count(*) AS n FROM comments WHERE UserId <> 0 GROUP BY UserId")

RATIO_COMMENTS_UPVOTES = """
SELECT comment_count, total_upvotes,
       CASE WHEN comment_count = 0 THEN 0.0 ELSE CAST(total_upvotes AS DOUBLE) / comment_count END AS ratio
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM comments) AS comment_count,
             (SELECT CAST(sum(Score) AS BIGINT) FROM posts) AS total_upvotes)
"""

RATIO_UPVOTES_EDITS = f"""
SELECT total_upvotes, total_edits,
       CASE WHEN total_edits = 0 THEN 0.0 ELSE CAST(total_upvotes AS DOUBLE) / total_edits END AS ratio
FROM (SELECT (SELECT CAST(sum(Score) AS BIGINT) FROM posts) AS total_upvotes,
             (SELECT CAST(count(*) AS BIGINT) FROM ({OWNED_POSTS})) AS total_edits)
"""

VIEWS_PER_QUESTION_RATIO = """
SELECT avg(coalesce(ViewCount, 0)) AS average_views_per_question
FROM posts WHERE coalesce(AnswerCount, 0) > 0
"""

INACTIVE_TAG_RATIO = """
SELECT CAST(count(*) AS BIGINT) AS inactive_tag_count, CAST(count(*) AS BIGINT) AS total_tag_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 1.0 END AS ratio
FROM tags
"""

POST_TAG_PAIRS = f"""
    SELECT DISTINCT p.post_id, t.Id AS tag_id
    FROM ({TAG_PIECES}) p
    JOIN (SELECT Id, {_clean('TagName', 35, '')} AS tagname FROM tags) t ON t.tagname = p.tag_name"""

INACTIVE_TAG_RATIO_LINKED = f"""
WITH linked AS ({POST_TAG_PAIRS})
SELECT CAST(count(*) FILTER (WHERE Id NOT IN (SELECT tag_id FROM linked)) AS BIGINT) AS inactive_tag_count,
       CAST(count(*) AS BIGINT) AS total_tag_count,
       CAST(count(*) FILTER (WHERE Id NOT IN (SELECT tag_id FROM linked)) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM tags
"""

AVG_VIEW_TO_ANSWER_RATIO = """
SELECT avg(CAST(coalesce(ViewCount, 0) AS DOUBLE) / AnswerCount) AS average
FROM posts WHERE coalesce(AnswerCount, 0) <> 0
"""

CHECK_DATA_RELATIONSHIPS = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM users) AS user_count,
       (SELECT CAST(count(*) AS BIGINT) FROM comments) AS comment_count,
       (SELECT CAST(count(*) AS BIGINT) FROM posts) AS post_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({LINKED_COMMENTS})) AS post_comment_links,
       (SELECT CAST(count(*) AS BIGINT) FROM comments WHERE {_clean('Text', 600, '')} <> '') AS comments_with_text,
       (SELECT CAST(count(DISTINCT Id) AS BIGINT) FROM ({LINKED_COMMENTS})) AS users_with_comments,
       (SELECT CAST(count(*) AS BIGINT) FROM ({OWNED_POSTS})) AS post_user_links,
       (SELECT CAST(count(*) AS BIGINT) FROM ({LINKED_COMMENTS})) AS actual_comments_with_links
"""

TAG_ENGAGEMENT_ANALYSIS = f"""
WITH pieces AS ({TAG_PIECES}),
pairs AS (SELECT p.tag_name, p.post_id, c.Id AS comment_id,
                 date_diff('microsecond', p.post_time, c.CreationDate) AS us
          FROM pieces p LEFT JOIN ({LINKED_COMMENTS}) c ON c.PostId = p.post_id)
SELECT tag_name, CAST(count(DISTINCT post_id) AS BIGINT) AS post_count,
       CAST(count(DISTINCT comment_id) AS BIGINT) AS comment_count,
       CAST(count(DISTINCT comment_id) AS DOUBLE) / count(DISTINCT post_id) AS comments_per_post,
       CASE WHEN count(us) = 0 THEN NULL
            ELSE {_round2('sum(us)', 'count(us)', 1_000_000)} / 60 END AS avg_response_time_minutes
FROM pairs GROUP BY tag_name
ORDER BY comment_count DESC, tag_name LIMIT 10
"""

KPI_SUMMARY = f"""
WITH a AS (SELECT (SELECT count(*) FROM comments) AS c, (SELECT sum(Score) FROM posts) AS s,
                  (SELECT count(*) FROM ({OWNED_POSTS})) AS e,
                  (SELECT sum(coalesce(ViewCount, 0)) FROM posts WHERE coalesce(AnswerCount, 0) > 0) AS v,
                  (SELECT count(*) FROM posts WHERE coalesce(AnswerCount, 0) > 0) AS q)
SELECT coalesce(CASE WHEN c = 0 THEN 0.0 ELSE {_round2('s', 'c')} END, 0.0) AS comments_per_upvote,
       coalesce(CASE WHEN e = 0 THEN 0.0 ELSE {_round2('s', 'e')} END, 0.0) AS upvotes_per_edit,
       coalesce(CASE WHEN q = 0 THEN 0.0 ELSE
           CAST(sign(CAST(v AS HUGEINT)) * ((2 * abs(CAST(v AS HUGEINT)) + q) // (2 * q)) AS DOUBLE) END, 0.0)
           AS avg_views_per_question
FROM a
"""

ACTIVITY_DISTRIBUTION = f"""
WITH a AS ({ACTIVE_VS_NON_ACTIVE_USERS})
SELECT activity_status, CAST(count(*) AS BIGINT) AS user_count,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM a) AS share
FROM a GROUP BY activity_status ORDER BY activity_status
"""

POST_COUNT_BOX_STATS = f"""
WITH a AS ({ACTIVE_VS_NON_ACTIVE_USERS})
SELECT activity_status, min(post_count) AS min_post_count,
       quantile_cont(post_count, 0.25) AS q1, quantile_cont(post_count, 0.5) AS median,
       quantile_cont(post_count, 0.75) AS q3, max(post_count) AS max_post_count
FROM a GROUP BY activity_status ORDER BY activity_status
"""

HUB_HASH_OVERLAP_AUDIT = """
WITH ids AS (
    SELECT 'hub_user' AS hub, 1 AS o, Id FROM users UNION ALL
    SELECT 'hub_post', 2, Id FROM posts UNION ALL
    SELECT 'hub_comment', 3, Id FROM comments UNION ALL
    SELECT 'hub_vote', 4, Id FROM votes UNION ALL
    SELECT 'hub_badge', 5, Id FROM badges UNION ALL
    SELECT 'hub_tag', 6, Id FROM tags),
hubs AS (SELECT DISTINCT hub, o FROM ids)
SELECT a.hub AS hub_a, b.hub AS hub_b,
       CAST((SELECT count(*) FROM (SELECT DISTINCT Id FROM ids WHERE hub = a.hub
                                   INTERSECT SELECT DISTINCT Id FROM ids WHERE hub = b.hub)) AS BIGINT)
           AS shared_keys
FROM hubs a JOIN hubs b ON a.o < b.o
"""
