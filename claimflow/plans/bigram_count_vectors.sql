-- Each distinct content as ascending vocabulary ranks and the counts of those bigrams.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
),
-- Spark's default English stop-word list (181 words).
sw AS (SELECT ['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'] AS words),
src AS (SELECT row_number() OVER () AS rid, content FROM d WHERE content IS NOT NULL AND content <> ''),
lm AS (SELECT map_from_entries(list({'key': form, 'value': lemma})) AS m FROM lemma_forms WHERE form IS NOT NULL),
tok AS (
  SELECT rid, content,
         list_filter(list_transform(regexp_extract_all(content, '[^ \t\n\r\f]+'),
                                    lambda t: regexp_replace(t, '\P{L}', '', 'g')),
                     lambda t: t <> '') AS normalized
  FROM src
), cl AS (
  SELECT rid, content, list_filter(normalized, lambda t: NOT list_contains(sw.words, lower(t))) AS clean_tokens
  FROM tok, sw
), le AS (
  SELECT rid, content, clean_tokens,
         list_transform(clean_tokens, lambda t: coalesce(map_extract_value(lm.m, t), t)) AS lemmas
  FROM cl, lm
), bg AS (
  SELECT rid, content, lemmas, list_transform(range(1, len(lemmas)), lambda i: lemmas[i] || ' ' || lemmas[i + 1]) AS bigrams
  FROM le
),
ex AS (SELECT rid, unnest(bigrams) AS term FROM bg),
stats AS (SELECT term, count(*)::BIGINT AS count, count(DISTINCT rid)::BIGINT AS doc_freq FROM ex GROUP BY term),
voc AS (SELECT term, (row_number() OVER (ORDER BY count DESC, term) - 1)::INTEGER AS rank, count, doc_freq FROM stats),
docs AS (SELECT DISTINCT content FROM d WHERE content IS NOT NULL AND content <> ''),
dbg AS (SELECT content, bigrams FROM bg GROUP BY content, bigrams),
de AS (SELECT content, unnest(bigrams) AS term FROM dbg),
dc AS (
  SELECT de.content, voc.rank, count(*)::DOUBLE AS cnt FROM de JOIN voc ON voc.term = de.term
  WHERE voc.rank < 262144 GROUP BY de.content, voc.rank
), agg AS (SELECT content, list(rank ORDER BY rank) AS indices, list(cnt ORDER BY rank) AS counts FROM dc GROUP BY content)
SELECT docs.content, coalesce(agg.indices, []::INTEGER[]) AS indices, coalesce(agg.counts, []::DOUBLE[]) AS counts
FROM docs LEFT JOIN agg ON agg.content = docs.content
