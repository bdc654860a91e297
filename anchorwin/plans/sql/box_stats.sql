-- Box statistics of stay length for the eight largest care units, ranked by median.
WITH v AS (SELECT first_careunit, los FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)),
u AS (
  SELECT first_careunit FROM v WHERE first_careunit IS NOT NULL
  GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 8
),
q AS (
  SELECT v.first_careunit, count(*) AS n, quantile_cont(los, 0.25) AS q1, quantile_cont(los, 0.5) AS median,
         quantile_cont(los, 0.75) AS q3
  FROM v JOIN u ON v.first_careunit = u.first_careunit GROUP BY v.first_careunit
)
SELECT q.first_careunit, q.n, q.q1, q.median, q.q3,
       (SELECT min(los) FROM v WHERE v.first_careunit = q.first_careunit AND los >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(los) FROM v WHERE v.first_careunit = q.first_careunit AND los <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(row_number() OVER (ORDER BY q.median DESC, q.first_careunit) AS INTEGER) AS ord
FROM q
