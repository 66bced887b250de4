-- Action and document pairs of every bulk file, with their validity.
WITH f AS (
  SELECT file_id,
         list_filter(list_transform(string_split(content, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                     lambda l: l <> '') AS lines
  FROM bulk_files
), p AS (
  SELECT file_id, (g.i // 2)::INTEGER AS pair, lines[g.i + 1] AS action, lines[g.i + 2] AS doc
  FROM f, LATERAL (SELECT unnest(range(0, len(lines), 2)) AS i) g
), c AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(action) THEN json_type(action) = 'OBJECT' AND json_type(action, '$.index') = 'OBJECT' END, false) AS action_ok,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS doc_ok
  FROM p
)
SELECT file_id, pair,
       CASE WHEN action_ok THEN json_extract_string(action, '$.index._index') END AS _index,
       CASE WHEN action_ok THEN json_extract_string(action, '$.index._id') END AS _id,
       doc, action_ok AND doc_ok AS valid
FROM c
