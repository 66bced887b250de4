-- The rating of each answered title before and after one more call.
WITH d AS (
  SELECT DISTINCT CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN json_extract_string(s, '$.title') END END AS title
  FROM (SELECT decode(value) AS s FROM article_messages)
), r AS (
  SELECT query, arg_max(body, (fetched_at, response_id)) AS body FROM claim_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END GROUP BY query
), c AS (
  SELECT query, arg_min(struct_pack(ms := elapsed_ms, http := http_status, body := body), (recorded_at, reply_id)) AS call
  FROM recorded_replies GROUP BY query
), a AS (
  SELECT title, coalesce(json_extract_string(r.body, '$.claims[0].claimReview[0].textualRating'), 'Unknown') AS old_rating,
         coalesce(call.ms <= 10000 AND call.http = 200 AND CASE WHEN json_valid(call.body) THEN json_type(call.body) = 'OBJECT' END, false) AS good,
         call.body AS body
  FROM d JOIN r ON title = r.query LEFT JOIN c ON title = c.query
), n AS (
  SELECT title, old_rating, good,
         CASE WHEN good THEN coalesce(json_extract_string(body, '$.claims[0].claimReview[0].textualRating'), 'Unknown') ELSE old_rating END AS new_rating
  FROM a
)
SELECT title, old_rating, new_rating, CASE WHEN NOT good THEN 'failed' WHEN old_rating <> new_rating THEN 'changed' ELSE 'unchanged' END AS status
FROM n
