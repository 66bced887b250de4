-- Reviews per publisher and verdict over every review of every good reply.
WITH r AS (
  SELECT body FROM claim_responses
  WHERE coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
), c AS (SELECT unnest(json_extract(body, '$.claims[*]')) AS claim FROM r),
v AS (
  SELECT unnest(json_extract(claim, '$.claimReview[*]')) AS review FROM c
  WHERE json_type(json_extract(claim, '$.claimReview')) = 'ARRAY'
), t AS (
  SELECT coalesce(json_extract_string(review, '$.publisher.name'), 'Unknown Source') AS publisher,
         json_extract_string(review, '$.textualRating') AS rating
  FROM v
)
SELECT publisher,
       CASE WHEN contains(lower(rating), 'false') THEN 'false'
            WHEN contains(lower(rating), 'true') THEN 'true'
            ELSE 'unverifiable' END AS verdict,
       count(*)::BIGINT AS n
FROM t GROUP BY 1, 2
