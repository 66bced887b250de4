-- Every result event that is a JSON object, without its top-level @version and host.
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM relay_messages)
SELECT "partition", "offset", json_merge_patch(s, json_object('@version', NULL, 'host', NULL))::VARCHAR AS event
FROM m WHERE coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false)
