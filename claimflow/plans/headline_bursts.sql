-- Messages of each title with less than an hour from one to the next, and the title's verdict.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
d AS (
  SELECT "timestamp" AS t, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN json_extract_string(s, '$.title') END END AS title
  FROM m
), g AS (
  SELECT title, t, coalesce(t >= lag(t) OVER w + INTERVAL 1 HOUR, true)::INT AS apart
  FROM d WHERE title IS NOT NULL WINDOW w AS (PARTITION BY title ORDER BY t)
), n AS (
  SELECT *, sum(apart) OVER (PARTITION BY title ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM g
), b AS (
  SELECT title, min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS n_messages FROM n GROUP BY title, burst
), r AS (
  SELECT query, arg_max(body, (fetched_at, response_id)) AS body FROM claim_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END GROUP BY query
), f AS (
  SELECT query, lower(json_extract_string(body, '$.claims[0].claimReview[0].textualRating')) AS rating FROM r
)
SELECT title, started_at, ended_at, n_messages,
       CASE WHEN rating LIKE '%false%' THEN 'false' WHEN rating LIKE '%true%' THEN 'true' ELSE 'unverifiable' END AS verdict
FROM b LEFT JOIN f ON title = query
