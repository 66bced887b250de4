-- Structure check of every export: parsed, valid, hit count and integral took.
SELECT export_id, index_name,
       coalesce(json_valid(body), false) AS parsed,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid,
       CASE WHEN json_valid(body) AND json_type(body, '$.response.hits.hits') = 'ARRAY'
            THEN json_array_length(body, '$.response.hits.hits')::INTEGER END AS n_hits,
       CASE WHEN json_valid(body) AND json_type(body, '$.response.took') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(body, '$.response.took')::BIGINT END AS took
FROM index_exports
