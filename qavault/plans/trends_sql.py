"""Reference SQL (DuckDB, over the raw export tables) for the trends by tag and by cohort."""

from __future__ import annotations

from qavault.plans.analytics_sql import POST_TIME, TAG_PIECES, USER_NAMES

POST_ACTIVITY_TIMELINE = f"""
WITH pairs AS (SELECT DISTINCT post_id, tag_name FROM ({TAG_PIECES})),
events AS (
    SELECT Id AS post_id, {POST_TIME} AS t, 1 AS p, 0 AS c, 0 AS v FROM posts
    UNION ALL SELECT PostId, CreationDate, 0, 1, 0 FROM comments
    UNION ALL SELECT PostId, CreationDate, 0, 0, 1 FROM votes),
monthly AS (
    SELECT tag_name, CAST(date_trunc('month', t) AS DATE) AS month, CAST(sum(p) AS BIGINT) AS post_count,
           CAST(sum(c) AS BIGINT) AS comment_count, CAST(sum(v) AS BIGINT) AS vote_count
    FROM events JOIN pairs USING (post_id) WHERE t IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(post_count) OVER w AS BIGINT) AS total_posts, CAST(sum(comment_count) OVER w AS BIGINT) AS total_comments,
       CAST(sum(vote_count) OVER w AS BIGINT) AS total_votes
FROM monthly WINDOW w AS (PARTITION BY tag_name ORDER BY month)
"""

TAG_ANSWER_TIMES = f"""
WITH pairs AS (SELECT DISTINCT post_id, tag_name FROM ({TAG_PIECES})),
timed AS (SELECT *, {POST_TIME} AS t FROM posts),
questions AS (
    SELECT q.Id AS post_id, count(a.Id) AS answers, count(*) FILTER (a.Id = q.AcceptedAnswerId) AS accepted,
           epoch_us(min(a.t)) - epoch_us(any_value(q.t)) AS delay
    FROM timed q LEFT JOIN timed a ON a.ParentId = q.Id AND a.PostTypeId = 2
    WHERE q.PostTypeId = 1 GROUP BY q.Id)
SELECT tag_name, count(*) AS question_count, count(*) FILTER (answers > 0) AS answered_count,
       count(*) FILTER (accepted > 0) AS accepted_count, median(delay) / 60000000 AS median_first_answer_minutes
FROM questions JOIN pairs USING (post_id) GROUP BY tag_name
"""

TAG_EXPERTS = f"""
WITH pairs AS (SELECT DISTINCT post_id, tag_name FROM ({TAG_PIECES})),
totals AS (
    SELECT tag_name, u.Id AS user_business_key, displayname, count(*) AS answer_count, CAST(coalesce(sum(a.Score), 0) AS BIGINT) AS total_score
    FROM posts a JOIN posts q ON q.Id = a.ParentId AND q.PostTypeId = 1 JOIN pairs ON pairs.post_id = q.Id
    JOIN ({USER_NAMES}) u ON u.Id = a.OwnerUserId
    WHERE a.PostTypeId = 2 AND a.OwnerUserId <> 0 GROUP BY ALL)
SELECT tag_name, row_number() OVER (PARTITION BY tag_name ORDER BY total_score DESC, user_business_key) AS rank,
       user_business_key, displayname, answer_count, total_score
FROM totals QUALIFY rank <= 10
"""

USER_RETENTION_COHORTS = f"""
WITH joined AS (SELECT Id, CAST(date_trunc('month', CreationDate) AS DATE) AS cohort_month FROM users WHERE CreationDate IS NOT NULL),
active AS (
    SELECT OwnerUserId AS Id, date_trunc('month', {POST_TIME}) AS m FROM posts
    UNION SELECT UserId, date_trunc('month', CreationDate) FROM comments)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS active_share
FROM active JOIN joined USING (Id) JOIN (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY 1) USING (cohort_month)
WHERE Id <> 0 AND m >= cohort_month GROUP BY 1, 2
"""
