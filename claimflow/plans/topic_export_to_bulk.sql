-- Topic-index hits with an index and an id as bulk lines keeping only the first topic weight.
WITH x AS (
  SELECT export_id, index_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid
  FROM index_exports
), h AS (
  SELECT export_id, index_name, (g.i - 1)::INTEGER AS pos,
         json_extract(body, '$.response.hits.hits[' || (g.i - 1) || ']') AS hit
  FROM x, LATERAL (SELECT unnest(range(1, json_array_length(body, '$.response.hits.hits')::BIGINT + 1)) AS i) g
  WHERE valid
), t AS (
  SELECT export_id, pos,
         json_extract_string(hit, '$._index') AS _index,
         json_extract_string(hit, '$._id') AS _id,
         coalesce(CASE WHEN json_type(hit, '$.fields.title') = 'ARRAY' THEN json_extract_string(hit, '$.fields.title[0]') ELSE json_extract_string(hit, '$.fields.title') END, 'No Title') AS title,
         coalesce(CASE WHEN json_type(hit, '$.fields.content') = 'ARRAY' THEN json_extract_string(hit, '$.fields.content[0]') ELSE json_extract_string(hit, '$.fields.content') END, 'No Content') AS content,
         coalesce(CASE WHEN json_type(hit, '$.fields.bigrams') = 'ARRAY' THEN json_extract_string(hit, '$.fields.bigrams[0]') ELSE json_extract_string(hit, '$.fields.bigrams') END, '') AS bigrams,
         coalesce(TRY_CAST(CASE WHEN json_type(hit, '$.fields.topicDistribution') = 'ARRAY'
                                THEN json_extract_string(hit, '$.fields.topicDistribution[0]')
                                ELSE json_extract_string(hit, '$.fields.topicDistribution') END AS DOUBLE), 0.0) AS topic0
  FROM h WHERE index_name = 'topic-index'
)
SELECT export_id, pos, _index, _id, topic0,
       json_object('index', json_object('_index', _index, '_id', _id))::VARCHAR AS action_line,
       json_object('title', title, 'content', content, 'bigrams', bigrams, 'topicDistribution', topic0)::VARCHAR AS doc_line
FROM t WHERE _index IS NOT NULL AND _id IS NOT NULL
