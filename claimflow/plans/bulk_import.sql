-- Documents of valid bulk pairs: the last per (_index, _id) in (path, pair) order; keyless pairs kept.
WITH f AS (
  SELECT path,
         list_filter(list_transform(string_split(content, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                     lambda l: l <> '') AS lines
  FROM bulk_files
), p AS (
  SELECT path, (g.i // 2)::INTEGER AS pair, lines[g.i + 1] AS action, lines[g.i + 2] AS doc
  FROM f, LATERAL (SELECT unnest(range(0, len(lines), 2)) AS i) g
), c AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(action) THEN json_type(action) = 'OBJECT' AND json_type(action, '$.index') = 'OBJECT' END, false) AS action_ok,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS doc_ok
  FROM p
), ok AS (
  SELECT path, pair, json_extract_string(action, '$.index._index') AS _index,
         json_extract_string(action, '$.index._id') AS _id, doc
  FROM c WHERE action_ok AND doc_ok
)
SELECT _index, _id, arg_max(doc, (path, pair)) AS doc FROM ok
WHERE _index IS NOT NULL AND _id IS NOT NULL GROUP BY _index, _id
UNION ALL
SELECT _index, _id, doc FROM ok WHERE _index IS NULL OR _id IS NULL
