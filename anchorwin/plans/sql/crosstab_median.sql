-- Median stay for the six largest units by the six commonest admission types; cells under 75 stays null.
WITH u AS (SELECT first_careunit, row_number() OVER (ORDER BY count(*) DESC, first_careunit) AS pu FROM icu_stays
           WHERE first_careunit IS NOT NULL GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 6),
t AS (SELECT admission_type, row_number() OVER (ORDER BY count(*) DESC, admission_type) AS pt FROM icu_stays
      WHERE admission_type IS NOT NULL GROUP BY admission_type ORDER BY count(*) DESC, admission_type LIMIT 6),
c AS (
  SELECT u.first_careunit, t.admission_type, u.pu, t.pt,
         count(s.los) FILTER (WHERE NOT isnan(s.los)) AS n,
         quantile_cont(s.los, 0.5) FILTER (WHERE NOT isnan(s.los)) AS med
  FROM u CROSS JOIN t
  LEFT JOIN icu_stays s ON s.first_careunit = u.first_careunit AND s.admission_type = t.admission_type
  GROUP BY u.first_careunit, t.admission_type, u.pu, t.pt
)
SELECT first_careunit, admission_type, CAST(n AS BIGINT) AS n, CASE WHEN n >= 75 THEN med END AS median_los
FROM c ORDER BY pu, pt
