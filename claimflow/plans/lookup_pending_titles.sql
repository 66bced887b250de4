-- Distinct titles with no good cached reply, with their message counts.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
),
ok AS (
  SELECT DISTINCT query FROM claim_responses
  WHERE coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
)
SELECT title, count(*)::BIGINT AS n_messages FROM d
WHERE title IS NOT NULL AND title NOT IN (SELECT query FROM ok WHERE query IS NOT NULL)
GROUP BY title
