-- One row per claim of each title's latest good reply, using the claim's first review.
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses WHERE query IS NOT NULL
), l AS (
  SELECT query, arg_max(body, (fetched_at, response_id)) AS body
  FROM r WHERE ok GROUP BY query
), c AS (
  SELECT query, json_extract(body, '$.claims') AS claims FROM l
), e AS (
  SELECT query, (g.i - 1)::INTEGER AS pos, json_extract(claims, '$[' || (g.i - 1) || ']') AS claim
  FROM c, LATERAL (SELECT unnest(range(1, coalesce(json_array_length(claims), 0)::BIGINT + 1)) AS i) g
  WHERE json_type(claims) = 'ARRAY'
)
SELECT query, pos,
       coalesce(json_extract_string(claim, '$.text'), 'N/A') AS title,
       coalesce(json_extract_string(claim, '$.text'), 'N/A') AS content,
       coalesce(json_extract_string(claim, '$.claimReview[0].textualRating'), 'Unknown') AS rating,
       coalesce(json_extract_string(claim, '$.claimReview[0].publisher.name'), 'Unknown Source') AS source,
       coalesce(json_extract_string(claim, '$.claimReview[0].url'), '#') AS url
FROM e
