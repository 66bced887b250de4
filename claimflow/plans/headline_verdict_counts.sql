-- Distinct rated titles per three-way verdict, with shares.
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
), st AS (
  SELECT title, arg_max_null(content, ("timestamp", "partition", "offset")) AS content, count(*)::BIGINT AS version
  FROM d WHERE title IS NOT NULL GROUP BY title
), rt AS (
  SELECT st.title, st.content, coalesce(fr.rating, 'Unknown') AS fake_news_rating, st.version
  FROM st LEFT JOIN fr ON st.title = fr.query
),
c AS (SELECT CASE WHEN contains(lower(fake_news_rating), 'false') THEN 'false' WHEN contains(lower(fake_news_rating), 'true') THEN 'true' ELSE 'unverifiable' END AS verdict, count(*)::BIGINT AS n FROM rt GROUP BY 1)
SELECT verdict, n, n / sum(n) OVER () AS share FROM c
