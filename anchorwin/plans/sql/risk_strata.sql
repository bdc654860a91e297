-- Predicted and observed short-stay percent in deciles of the admission-hour score, repeated edges removed.
WITH s AS (
  SELECT CASE WHEN los <= 2 THEN 1 ELSE 0 END AS label, round_even(hour(intime) / 23.0, 2) AS score
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
e AS (SELECT list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS q FROM s),
b AS (SELECT s.*, CAST(1 + len(list_filter(e.q[2:len(e.q) - 1], lambda x: x < s.score)) AS INTEGER) AS risk_stratum FROM s, e)
SELECT risk_stratum, 100.0 * avg(score) AS mean_predicted_pct, 100.0 * avg(label) AS observed_pct, count(*) AS n
FROM b GROUP BY risk_stratum ORDER BY risk_stratum
