-- Per valid results request: best stored hit with its rating, and every claim of the title with a verdict.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM article_messages),
v AS (SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS valid FROM m),
d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(s, '$.title') END AS title,
         CASE WHEN valid THEN json_extract_string(s, '$.content') END AS content
  FROM v
), r AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM claim_responses WHERE query IS NOT NULL
), l AS (
  SELECT query, bool_or(ok) AS has_ok, arg_max(body, (fetched_at, response_id)) FILTER (WHERE ok) AS body
  FROM r GROUP BY query
), fr AS (
  SELECT query, coalesce(CASE WHEN has_ok THEN json_extract_string(body, '$.claims[0].claimReview[0].textualRating') END, 'Unknown') AS rating
  FROM l
), st AS (
  SELECT title, arg_max_null(content, ("timestamp", "partition", "offset")) AS content, count(*)::BIGINT AS version
  FROM d WHERE title IS NOT NULL GROUP BY title
), rt AS (
  SELECT st.title, st.content, coalesce(fr.rating, 'Unknown') AS fake_news_rating, st.version
  FROM st LEFT JOIN fr ON st.title = fr.query
), sto AS (
  SELECT title, min(("timestamp", "partition", "offset")) AS first_order
  FROM d WHERE title IS NOT NULL GROUP BY title
), tt AS (SELECT title, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM sto),
e AS (SELECT title, len(terms) AS dl, unnest(terms) AS term FROM tt),
p AS (SELECT term, title, count(*) AS tf, any_value(dl) AS dl FROM e GROUP BY term, title),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT title, any_value(dl) AS dl FROM p GROUP BY title)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
w AS (
  SELECT p.term, p.title,
         ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
           / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / stats.avgdl)) AS w
  FROM p JOIN df USING (term), stats
),
q AS (SELECT DISTINCT title AS query FROM headline_requests WHERE kind = 'results' AND title IS NOT NULL AND title <> ''),
qe AS (SELECT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM q),
qt AS (SELECT query, term, count(*) AS qtf FROM qe GROUP BY query, term),
sc AS (SELECT qt.query, w.title AS store_title, sum(qt.qtf * w.w) AS score FROM qt JOIN w USING (term) GROUP BY 1, 2),
rk AS (
  SELECT sc.*, row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, sto.first_order, store_title) AS rank
  FROM sc JOIN sto ON sto.title = sc.store_title
),
ok_l AS (SELECT query, body FROM l WHERE has_ok),
cj AS (SELECT query, json_extract(body, '$.claims') AS claims FROM ok_l),
ce AS (
  SELECT query, (g.i - 1)::INTEGER AS pos, json_extract(claims, '$[' || (g.i - 1) || ']') AS claim
  FROM cj, LATERAL (SELECT unnest(range(1, coalesce(json_array_length(claims), 0)::BIGINT + 1)) AS i) g
  WHERE json_type(claims) = 'ARRAY'
), cf AS (
  SELECT query, pos,
         coalesce(json_extract_string(claim, '$.text'), 'N/A') AS text,
         coalesce(json_extract_string(claim, '$.claimReview[0].textualRating'), 'Unknown') AS rating,
         coalesce(json_extract_string(claim, '$.claimReview[0].publisher.name'), 'Unknown Source') AS source,
         coalesce(json_extract_string(claim, '$.claimReview[0].url'), '#') AS url
  FROM ce
), cl AS (
  SELECT query, list({'pos': pos, 'text': text, 'rating': rating, 'source': source, 'url': url,
                      'verdict': CASE WHEN contains(lower(rating), 'false') THEN 'false'
                                      WHEN contains(lower(rating), 'true') THEN 'true'
                                      ELSE 'unverifiable' END} ORDER BY pos) AS claims
  FROM cf GROUP BY query
), hit AS (SELECT query, store_title FROM rk WHERE rank = 1)
SELECT h.request_id, h.title, hit.store_title AS hit_title, rt.content AS hit_content,
       rt.fake_news_rating AS hit_rating,
       CASE WHEN cl.claims IS NULL
            THEN []::STRUCT(pos INTEGER, text VARCHAR, rating VARCHAR, source VARCHAR, url VARCHAR, verdict VARCHAR)[]
            ELSE cl.claims END AS claims
FROM headline_requests h
LEFT JOIN hit ON hit.query = h.title
LEFT JOIN rt ON rt.title = hit.store_title
LEFT JOIN cl ON cl.query = h.title
WHERE h.kind = 'results' AND h.title IS NOT NULL AND h.title <> ''
