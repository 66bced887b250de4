-- Results requests whose title had another verdict when they were submitted than it has now.
WITH good AS (
  SELECT query, fetched_at, response_id,
         coalesce(json_extract_string(body, '$.claims[0].claimReview[0].textualRating'), 'Unknown') AS rating
  FROM claim_responses
  WHERE query IS NOT NULL AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), judged AS (
  SELECT *, CASE WHEN contains(lower(rating), 'false') THEN 'false' WHEN contains(lower(rating), 'true') THEN 'true' ELSE 'unverifiable' END AS verdict
  FROM good
), latest AS (
  SELECT query, arg_max(rating, (fetched_at, response_id)) AS rating, arg_max(verdict, (fetched_at, response_id)) AS verdict FROM judged GROUP BY query
), stretch AS (  -- replies with the present verdict after which no other verdict came
  SELECT j.query, min(j.fetched_at) AS corrected_at
  FROM judged j JOIN latest l USING (query)
  WHERE NOT EXISTS (SELECT 1 FROM judged o WHERE o.query = j.query AND o.verdict <> l.verdict AND (o.fetched_at, o.response_id) >= (j.fetched_at, j.response_id))
  GROUP BY j.query
), asked AS (
  SELECT request_id, title, submitted_at FROM headline_requests WHERE kind = 'results' AND title <> ''
), shown AS (
  SELECT a.request_id, arg_max(j.rating, (j.fetched_at, j.response_id)) AS rating, arg_max(j.verdict, (j.fetched_at, j.response_id)) AS verdict
  FROM asked a JOIN judged j ON j.query = a.title AND j.fetched_at <= a.submitted_at GROUP BY a.request_id
)
SELECT request_id, title, coalesce(s.rating, 'Unknown') AS shown_rating, l.rating AS current_rating,
       coalesce(s.verdict, 'unverifiable') AS shown_verdict, l.verdict AS current_verdict, corrected_at
FROM asked a JOIN latest l ON l.query = a.title JOIN stretch t ON t.query = a.title LEFT JOIN shown s USING (request_id)
WHERE coalesce(s.verdict, 'unverifiable') <> l.verdict
