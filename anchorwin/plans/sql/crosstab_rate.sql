-- Percent of stays under one day for the six largest units by the six commonest admission locations.
WITH u AS (SELECT first_careunit, row_number() OVER (ORDER BY count(*) DESC, first_careunit) AS pu FROM icu_stays
           WHERE first_careunit IS NOT NULL GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 6),
t AS (SELECT admission_location, row_number() OVER (ORDER BY count(*) DESC, admission_location) AS pt FROM icu_stays
      WHERE admission_location IS NOT NULL GROUP BY admission_location ORDER BY count(*) DESC, admission_location LIMIT 6),
c AS (
  SELECT u.first_careunit, t.admission_location, u.pu, t.pt,
         count(s.stay_id) AS n,
         count(s.stay_id) FILTER (WHERE s.los < 1 AND NOT isnan(s.los)) AS short_n
  FROM u CROSS JOIN t
  LEFT JOIN icu_stays s ON s.first_careunit = u.first_careunit AND s.admission_location = t.admission_location
  GROUP BY u.first_careunit, t.admission_location, u.pu, t.pt
)
SELECT first_careunit, admission_location, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 75 THEN 100.0 * short_n / n END AS short_pct
FROM c ORDER BY pu, pt
