-- Rating-index hits of valid exports as bulk action and document lines.
WITH x AS (
  SELECT export_id, index_name, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.response.hits.hits') = 'ARRAY' END, false) AS valid
  FROM index_exports
), h AS (
  SELECT export_id, index_name, (g.i - 1)::INTEGER AS pos,
         json_extract(body, '$.response.hits.hits[' || (g.i - 1) || ']') AS hit
  FROM x, LATERAL (SELECT unnest(range(1, json_array_length(body, '$.response.hits.hits')::BIGINT + 1)) AS i) g
  WHERE valid
), r AS (
  SELECT export_id, pos,
         coalesce(json_extract_string(hit, '$._index'), 'unknown_index') AS _index,
         coalesce(json_extract_string(hit, '$._id'), 'unknown_id') AS _id,
         coalesce(CASE WHEN json_type(hit, '$.fields.title') = 'ARRAY' THEN json_extract_string(hit, '$.fields.title[0]') ELSE json_extract_string(hit, '$.fields.title') END, 'No Title') AS title,
         coalesce(CASE WHEN json_type(hit, '$.fields.content') = 'ARRAY' THEN json_extract_string(hit, '$.fields.content[0]') ELSE json_extract_string(hit, '$.fields.content') END, 'No Content') AS content,
         coalesce(CASE WHEN json_type(hit, '$.fields.fake_news_rating') = 'ARRAY' THEN json_extract_string(hit, '$.fields.fake_news_rating[0]') ELSE json_extract_string(hit, '$.fields.fake_news_rating') END, 'Unknown') AS fake_news_rating
  FROM h WHERE index_name = 'rating-index'
)
SELECT export_id, pos, _index, _id,
       json_object('index', json_object('_index', _index, '_id', _id))::VARCHAR AS action_line,
       json_object('title', title, 'content', content, 'fake_news_rating', fake_news_rating)::VARCHAR AS doc_line
FROM r
