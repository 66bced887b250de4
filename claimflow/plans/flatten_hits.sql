-- One row per hit of each valid export, with defaults for missing index and id.
WITH x AS (
  SELECT export_id, index_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid
  FROM index_exports
), h AS (
  SELECT export_id, index_name, (g.i - 1)::INTEGER AS pos,
         json_extract(body, '$.response.hits.hits[' || (g.i - 1) || ']') AS hit
  FROM x, LATERAL (SELECT unnest(range(1, json_array_length(body, '$.response.hits.hits')::BIGINT + 1)) AS i) g
  WHERE valid
)
SELECT export_id, pos,
       coalesce(json_extract_string(hit, '$._index'), 'unknown_index') AS _index,
       coalesce(json_extract_string(hit, '$._id'), 'unknown_id') AS _id,
       TRY_CAST(json_extract(hit, '$._version') AS BIGINT) AS version,
       coalesce(json_extract(hit, '$.fields')::VARCHAR, '{}') AS fields
FROM h
