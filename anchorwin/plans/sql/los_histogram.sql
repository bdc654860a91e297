-- Fifty equal-width bins of stay length over [min, max] of the values up to 15 days.
WITH v AS (SELECT los FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los) AND los <= 15),
r AS (
  SELECT CASE WHEN min(los) = max(los) THEN min(los) - 0.5 ELSE min(los) END AS lo,
         CASE WHEN min(los) = max(los) THEN max(los) + 0.5 ELSE max(los) END AS hi
  FROM v
),
w AS (SELECT lo, hi, (hi - lo) / 50 AS width FROM r),
b AS (
  SELECT CAST(least(floor((v.los - w.lo) / w.width), 49) AS INTEGER) AS bin FROM v, w
)
SELECT CAST(g.i AS INTEGER) AS bin, w.lo + g.i * w.width AS lower, w.lo + (g.i + 1) * w.width AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = g.i) AS BIGINT) AS n
FROM range(50) g(i), w
ORDER BY bin
