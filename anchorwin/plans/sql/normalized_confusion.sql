-- Counts and row shares of actual against predicted short-stay class for the admission-hour score.
WITH s AS (
  SELECT CASE WHEN los <= 2 THEN 'short' ELSE 'longer' END AS actual,
         CASE WHEN round_even(hour(intime) / 23.0, 2) >= 0.5 THEN 'short' ELSE 'longer' END AS predicted
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
d(actual, predicted, pa, pp) AS (VALUES ('short', 'short', 0, 0), ('short', 'longer', 0, 1),
                                        ('longer', 'short', 1, 0), ('longer', 'longer', 1, 1)),
c AS (SELECT d.actual, d.predicted, d.pa, d.pp, count(s.actual) AS cnt
      FROM d LEFT JOIN s ON s.actual = d.actual AND s.predicted = d.predicted
      GROUP BY d.actual, d.predicted, d.pa, d.pp)
SELECT actual, predicted, CAST(cnt AS BIGINT) AS count,
       coalesce(cnt / nullif(sum(cnt) OVER (PARTITION BY actual), 0)::DOUBLE, 0.0) AS share
FROM c ORDER BY pa, pp
