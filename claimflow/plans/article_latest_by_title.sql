-- Last message per exact title in (timestamp, partition, offset) order, with write count.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
)
SELECT title,
       arg_max_null(content, ("timestamp", "partition", "offset")) AS content,
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
       max("timestamp") AS "timestamp",
       min("timestamp") AS first_timestamp,
       count(*)::BIGINT AS version
FROM d WHERE title IS NOT NULL GROUP BY title
