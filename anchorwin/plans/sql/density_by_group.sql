-- Violin data: Gaussian kernel density (Scott's bandwidth) of remaining days after day one
-- at 100 grid points per age band, with the band's quartiles.
WITH base AS (
  SELECT CASE WHEN p.anchor_age >= 0 AND p.anchor_age < 40 THEN '<40'
              WHEN p.anchor_age >= 40 AND p.anchor_age < 60 THEN '40-59'
              WHEN p.anchor_age >= 60 AND p.anchor_age < 75 THEN '60-74'
              WHEN p.anchor_age >= 75 AND p.anchor_age < 200 THEN '75+' END AS age_bucket,
         s.los - 1 AS r
  FROM icu_stays s LEFT JOIN icu_patients p ON s.subject_id = p.subject_id
  WHERE s.los >= 1
),
b AS (SELECT * FROM base WHERE age_bucket IS NOT NULL),
st AS (
  SELECT age_bucket, count(*) AS n, stddev_samp(r) AS s, min(r) AS lo, max(r) AS hi,
         quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
  FROM b GROUP BY age_bucket HAVING count(DISTINCT r) >= 2
),
g AS (
  SELECT st.*, grid.point, st.lo + grid.point * (st.hi - st.lo) / 99.0 AS x, st.s * pow(st.n, -0.2) AS h
  FROM st CROSS JOIN range(100) grid(point)
)
SELECT g.age_bucket, CAST(g.point AS INTEGER) AS point, g.x,
       avg(exp(-0.5 * ((g.x - b.r) / g.h) * ((g.x - b.r) / g.h))) / sqrt(2 * pi()) / g.h AS density,
       g.q1, g.median, g.q3
FROM g JOIN b ON g.age_bucket = b.age_bucket
GROUP BY g.age_bucket, g.point, g.x, g.h, g.q1, g.median, g.q3
