-- The no-content sentence for every request with a title.
SELECT request_id, '⚠ Nessun contenuto disponibile per ''' || title || '''.' AS placeholder
FROM headline_requests WHERE title IS NOT NULL AND title <> ''
