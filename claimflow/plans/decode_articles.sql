-- Title and content of every article message; valid when the value is a JSON object.
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages
), v AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
       CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content,
       valid
FROM v
