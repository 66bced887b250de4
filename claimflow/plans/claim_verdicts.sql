-- Every flattened claim's first-review rating with its three-way verdict.
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses WHERE query IS NOT NULL
), l AS (
  SELECT query, arg_max(body, (fetched_at, response_id)) AS body FROM r WHERE ok GROUP BY query
), c AS (SELECT query, json_extract(body, '$.claims') AS claims FROM l),
e AS (
  SELECT query, (g.i - 1)::INTEGER AS pos, json_extract(claims, '$[' || (g.i - 1) || ']') AS claim
  FROM c, LATERAL (SELECT unnest(range(1, coalesce(json_array_length(claims), 0)::BIGINT + 1)) AS i) g
  WHERE json_type(claims) = 'ARRAY'
), f AS (
  SELECT query, pos, coalesce(json_extract_string(claim, '$.claimReview[0].textualRating'), 'Unknown') AS rating FROM e
)
SELECT query, pos, rating,
       CASE WHEN contains(lower(rating), 'false') THEN 'false'
            WHEN contains(lower(rating), 'true') THEN 'true'
            ELSE 'unverifiable' END AS verdict
FROM f
