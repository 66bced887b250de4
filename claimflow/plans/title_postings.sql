-- The term index of stored titles: term, title, tf, dl and df.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
),
t AS (SELECT DISTINCT title FROM d WHERE title IS NOT NULL),
tt AS (SELECT title, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM t),
e AS (SELECT title, len(terms)::INTEGER AS dl, unnest(terms) AS term FROM tt),
p AS (SELECT term, title, count(*)::INTEGER AS tf, any_value(dl) AS dl FROM e GROUP BY term, title)
SELECT term, title, tf, dl, (count(*) OVER (PARTITION BY term))::BIGINT AS df FROM p
