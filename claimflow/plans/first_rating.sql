-- Per queried title: status and the first review's rating of the first claim of its latest good reply.
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses WHERE query IS NOT NULL
), l AS (
  SELECT query, bool_or(ok) AS has_ok,
         arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
  FROM r GROUP BY query
)
SELECT query,
       CASE WHEN has_ok THEN 'ok' ELSE 'error' END AS status,
       coalesce(CASE WHEN has_ok THEN json_extract_string(body, '$.claims[0].claimReview[0].textualRating') END,
                'Unknown') AS rating
FROM l
