-- Runs of equal ratings in each query's good replies, in the order they were fetched.
WITH good AS (
  SELECT query, fetched_at, response_id,
         coalesce(json_extract_string(body, '$.claims[0].claimReview[0].textualRating'), 'Unknown') AS rating
  FROM claim_responses
  WHERE query IS NOT NULL AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at, response_id)
          - row_number() OVER (PARTITION BY query, rating ORDER BY fetched_at, response_id) AS run
  FROM good
), runs AS (
  SELECT query, rating, min((fetched_at, response_id)) AS first, min(fetched_at) AS valid_from, count(*) AS n_responses
  FROM placed GROUP BY query, rating, run
)
SELECT query, row_number() OVER w AS seq, rating, valid_from, lead(valid_from) OVER w AS valid_to, n_responses
FROM runs WINDOW w AS (PARTITION BY query ORDER BY first)
