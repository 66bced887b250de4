-- Every article row with its exact title's rating, Unknown by default.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
), r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses WHERE query IS NOT NULL
), l AS (
  SELECT query, bool_or(ok) AS has_ok, arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
  FROM r GROUP BY query
), fr AS (
  SELECT query, coalesce(CASE WHEN has_ok THEN json_extract_string(body, '$.claims[0].claimReview[0].textualRating') END, 'Unknown') AS rating
  FROM l
)
SELECT d."partition", d."offset", d.title, d.content, coalesce(fr.rating, 'Unknown') AS fake_news_rating
FROM d LEFT JOIN fr ON d.title = fr.query
