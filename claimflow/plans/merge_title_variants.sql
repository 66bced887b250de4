-- The rating table with titles of the same terms in the same order merged.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT ("timestamp", "partition", "offset") AS place,
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
), st AS (
  SELECT title, arg_max_null(content, place) AS content, max(place) AS last, count(*) AS version FROM d WHERE title IS NOT NULL GROUP BY title
), r AS (
  SELECT query, max((fetched_at, response_id)) AS answered,
         coalesce(json_extract_string(arg_max(body, (fetched_at, response_id)), '$.claims[0].claimReview[0].textualRating'), 'Unknown') AS rating
  FROM claim_responses WHERE query IS NOT NULL AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END GROUP BY query
), t AS (
  SELECT st.*, r.answered, coalesce(r.rating, 'Unknown') AS rating, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms
  FROM st LEFT JOIN r ON r.query = st.title
)
SELECT arg_max(title, last) AS title, arg_max_null(content, last) AS content,
       coalesce(arg_max(rating, answered) FILTER (WHERE rating <> 'Unknown'), 'Unknown') AS fake_news_rating,
       sum(version)::BIGINT AS version, count(*) AS n_titles
FROM t GROUP BY CASE WHEN len(terms) > 0 THEN terms ELSE [' ' || title] END
