-- Tokens of each distinct content with every non-letter deleted and empty tokens dropped.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
), docs AS (SELECT DISTINCT content FROM d WHERE content IS NOT NULL AND content <> '')
SELECT content,
       list_filter(list_transform(regexp_extract_all(content, '[^ \t\n\r\f]+'),
                                  lambda t: regexp_replace(t, '\P{L}', '', 'g')),
                   lambda t: t <> '') AS normalized
FROM docs
