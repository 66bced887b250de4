-- The twenty most often submitted titles, ties broken by title.
WITH c AS (
  SELECT title, count(*)::BIGINT AS n FROM headline_requests
  WHERE title IS NOT NULL AND title <> '' GROUP BY title
)
SELECT (row_number() OVER (ORDER BY n DESC, title))::INTEGER AS rank, title, n
FROM c ORDER BY n DESC, title LIMIT 20
