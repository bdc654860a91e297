-- TF-IDF weight of each vocabulary term in each stay's first-day note text, L2-normalised per stay.
WITH docs AS (
  SELECT s.stay_id,
         coalesce(string_agg(n.text, chr(10) || chr(10) ORDER BY n.charttime, n.text)
                  FILTER (WHERE n.text IS NOT NULL AND n.text <> ''), '') AS doc
  FROM icu_stays s LEFT JOIN icu_radiology_notes n
    ON n.stay_id = s.stay_id AND n.charttime >= s.intime AND n.charttime < s.intime + INTERVAL 24 HOUR
  GROUP BY s.stay_id
),
-- Spark's built-in English stop-word list.
toks AS (
  SELECT stay_id, list_filter(regexp_extract_all(lower(doc), '[\p{L}\p{N}_]{2,}'),
                              lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t)) AS tk
  FROM docs
),
terms AS (
  SELECT stay_id, unnest(tk) AS term FROM toks
  UNION ALL
  SELECT stay_id, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term FROM toks
),
tf AS (SELECT stay_id, term, count(*) AS tf FROM terms GROUP BY stay_id, term),
vocab AS (
  SELECT term, count(*) AS df, sum(tf) AS total_count,
         ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
  FROM tf GROUP BY term HAVING count(*) >= 10
  ORDER BY total_count DESC, term LIMIT 600
)
, raw AS (SELECT tf.stay_id, tf.term, tf.tf, tf.tf * v.idf AS r FROM tf JOIN vocab v ON tf.term = v.term)
SELECT stay_id, term, CAST(tf AS BIGINT) AS tf, r / sqrt(sum(r * r) OVER (PARTITION BY stay_id)) AS weight FROM raw
