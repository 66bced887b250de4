-- Every distinct rating text over all reviews of all good replies, with count and verdict.
WITH r AS (
  SELECT body FROM claim_responses
  WHERE coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
), c AS (
  SELECT unnest(json_extract(body, '$.claims[*]')) AS claim FROM r
), v AS (
  SELECT unnest(json_extract(claim, '$.claimReview[*]')) AS review FROM c
  WHERE json_type(json_extract(claim, '$.claimReview')) = 'ARRAY'
), t AS (SELECT json_extract_string(review, '$.textualRating') AS rating FROM v)
SELECT rating, count(*)::BIGINT AS n,
       CASE WHEN contains(lower(rating), 'false') THEN 'false'
            WHEN contains(lower(rating), 'true') THEN 'true'
            ELSE 'unverifiable' END AS verdict
FROM t WHERE rating IS NOT NULL GROUP BY rating
