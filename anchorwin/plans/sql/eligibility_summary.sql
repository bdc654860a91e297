-- Stays with and without a complete first-day window (los >= 1), in count and percent.
WITH f AS (
  SELECT coalesce(los >= 1 AND NOT isnan(los), false) AS eligible FROM icu_stays
),
d(eligible, pos) AS (VALUES (true, 0), (false, 1))
SELECT d.eligible, CAST(count(f.eligible) AS BIGINT) AS n,
       100.0 * count(f.eligible) / (SELECT count(*) FROM f) AS pct
FROM d LEFT JOIN f ON f.eligible = d.eligible
GROUP BY d.eligible, d.pos ORDER BY d.pos
