-- Distinct decoded titles with the number of messages carrying each.
WITH m AS (SELECT decode(value) AS s FROM article_messages),
v AS (SELECT s, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (SELECT CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title FROM v)
SELECT title, count(*)::BIGINT AS n FROM d WHERE title IS NOT NULL GROUP BY title
