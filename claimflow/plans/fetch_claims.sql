-- One call for each title without a good reply.
WITH d AS (
  SELECT DISTINCT CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN json_extract_string(s, '$.title') END END AS title
  FROM (SELECT decode(value) AS s FROM article_messages)
), c AS (
  SELECT query, arg_min(struct_pack(ms := elapsed_ms, http := http_status, body := body), (recorded_at, reply_id)) AS call
  FROM recorded_replies GROUP BY query
), a AS (
  SELECT title, CASE WHEN call.ms <= 10000 THEN call.http ELSE 0 END AS http_status, CASE WHEN call.ms <= 10000 THEN call.body END AS body
  FROM d LEFT JOIN c ON title = query
  WHERE title IS NOT NULL AND title NOT IN (
    SELECT query FROM claim_responses
    WHERE query IS NOT NULL AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)
)
SELECT title, http_status, body,
       CASE WHEN http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END THEN 'ok' ELSE 'error' END AS status
FROM a
