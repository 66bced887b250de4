-- Decoded article messages whose content is neither null nor ''.
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages
), v AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m
), d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
)
SELECT * FROM d WHERE content IS NOT NULL AND content <> ''
