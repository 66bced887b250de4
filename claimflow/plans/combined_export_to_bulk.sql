-- Hits of every valid export in one record shape, with their document lines.
WITH x AS (
  SELECT export_id, index_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid
  FROM index_exports
), h AS (
  SELECT export_id, index_name, (g.i - 1)::INTEGER AS pos,
         json_extract(body, '$.response.hits.hits[' || (g.i - 1) || ']') AS hit
  FROM x, LATERAL (SELECT unnest(range(1, json_array_length(body, '$.response.hits.hits')::BIGINT + 1)) AS i) g
  WHERE valid
), c AS (
  SELECT export_id, pos,
         coalesce(json_extract_string(hit, '$._index'), 'unknown-index') AS _index,
         coalesce(json_extract_string(hit, '$._id'), 'unknown-id') AS _id,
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
         CASE WHEN json_type(hit, '$.fields.fake_news_rating') = 'ARRAY' THEN json_extract_string(hit, '$.fields.fake_news_rating[0]') ELSE json_extract_string(hit, '$.fields.fake_news_rating') END AS fake_news_rating
  FROM h
)
SELECT export_id, pos, _index, _id, title, content, bigrams, topicDistribution, fake_news_rating,
       CASE WHEN fake_news_rating IS NULL
            THEN json_object('title', title, 'content', content, 'bigrams', bigrams, 'topicDistribution', topicDistribution)
            ELSE json_object('title', title, 'content', content, 'bigrams', bigrams, 'topicDistribution', topicDistribution,
                             'fake_news_rating', fake_news_rating) END::VARCHAR AS doc_line
FROM c
