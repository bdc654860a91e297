-- Mean admission-hour score and observed short-stay rate in ten right-closed quantile bins.
WITH s AS (
  SELECT CASE WHEN los <= 2 THEN 1 ELSE 0 END AS label, round_even(hour(intime) / 23.0, 2) AS score
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
e AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM s),
b AS (SELECT s.*, CAST(len(list_filter(e.q, lambda x: x < s.score)) AS INTEGER) AS bin FROM s, e)
SELECT bin, avg(score) AS mean_score, avg(label) AS observed_rate, count(*) AS n
FROM b GROUP BY bin ORDER BY bin
