-- Status and typed claims of every fact-check reply.
WITH r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses
), t AS (
  SELECT *, CASE WHEN ok THEN json_transform(body,
      '{"claims": [{"text": "VARCHAR", "claimReview": [{"textualRating": "VARCHAR", "url": "VARCHAR", "publisher": {"name": "VARCHAR"}}]}]}'
    ).claims END AS c
  FROM r
)
SELECT response_id, query, fetched_at, http_status, ok,
       CASE WHEN ok THEN coalesce(len(c), 0)::INTEGER END AS n_claims,
       CASE WHEN ok THEN coalesce(c, []) END AS claims
FROM t
