-- Result events that are JSON objects, without their top-level @version and host.
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM relay_messages),
v AS (SELECT * FROM m WHERE coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false)),
k AS (SELECT "partition", "offset", s, list_filter(json_keys(s), lambda x: x NOT IN ('@version', 'host')) AS keys FROM v)
SELECT "partition", "offset",
       json_merge_patch(s, json_object('@version', NULL, 'host', NULL))::VARCHAR AS event,
       len(keys)::INTEGER AS n_keys
FROM k
