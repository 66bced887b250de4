-- Mean weight per topic position over records with exactly five weights.
WITH x AS (
  SELECT export_id, index_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid
  FROM index_exports
), h AS (
  SELECT export_id, index_name, (g.i - 1)::INTEGER AS pos,
         json_extract(body, '$.response.hits.hits[' || (g.i - 1) || ']') AS hit
  FROM x, LATERAL (SELECT unnest(range(1, json_array_length(body, '$.response.hits.hits')::BIGINT + 1)) AS i) g
  WHERE valid
), tr AS (
  SELECT export_id, pos, coalesce(json_extract_string(hit, '$._id'), 'unknown_id') AS _id,
         coalesce(CASE WHEN json_type(hit, '$.fields.title') = 'ARRAY' THEN json_extract_string(hit, '$.fields.title[0]') ELSE json_extract_string(hit, '$.fields.title') END, 'No Title') AS title,
         coalesce(CASE WHEN json_type(hit, '$.fields.content') = 'ARRAY' THEN json_extract_string(hit, '$.fields.content[0]') ELSE json_extract_string(hit, '$.fields.content') END, 'No Content') AS content,
         coalesce(CASE WHEN json_type(hit, '$.fields.bigrams') = 'ARRAY' THEN json_extract_string(hit, '$.fields.bigrams[0]') ELSE json_extract_string(hit, '$.fields.bigrams') END, '') AS bigrams,
         CASE WHEN json_type(hit, '$.fields.topicDistribution') = 'ARRAY'
                   AND json_array_length(hit, '$.fields.topicDistribution') > 0
                THEN json_transform(json_extract(hit, '$.fields.topicDistribution'), '["DOUBLE"]')
              WHEN TRY_CAST(json_extract_string(hit, '$.fields.topicDistribution') AS DOUBLE) IS NOT NULL
                   AND json_type(hit, '$.fields.topicDistribution') <> 'ARRAY'
                THEN [TRY_CAST(json_extract_string(hit, '$.fields.topicDistribution') AS DOUBLE)]
              ELSE [0.0::DOUBLE] END AS topicDistribution,
         coalesce(TRY_CAST(CASE WHEN json_type(hit, '$.fields.topicDistribution') = 'ARRAY'
                                THEN json_extract_string(hit, '$.fields.topicDistribution[0]')
                                ELSE json_extract_string(hit, '$.fields.topicDistribution') END AS DOUBLE), 0.0) AS topic0
  FROM h WHERE index_name = 'topic-index'
),
k AS (SELECT topicDistribution AS td FROM tr WHERE len(topicDistribution) = 5),
e AS (SELECT (g.i - 1)::INTEGER AS topic, td[g.i] AS w FROM k, LATERAL (SELECT unnest(range(1, 6)) AS i) g)
SELECT topic, avg(w) AS mean_weight, count(*)::BIGINT AS n FROM e GROUP BY topic
