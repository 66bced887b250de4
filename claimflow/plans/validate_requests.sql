-- Every request flagged valid unless its title is null or ''.
SELECT request_id, kind, title, coalesce(title IS NOT NULL AND title <> '', false) AS valid
FROM headline_requests
