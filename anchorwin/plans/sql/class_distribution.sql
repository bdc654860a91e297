-- Percent of stays in each declared class of both targets, empty classes included.
WITH l AS (
  SELECT CASE WHEN los <= 2 THEN 'short' ELSE 'longer' END AS b,
         CASE WHEN los < 2 THEN 'short' WHEN los <= 5 THEN 'medium' ELSE 'long' END AS t
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
d(target, class, pos) AS (
  VALUES ('binary', 'short', 0), ('binary', 'longer', 1),
         ('three_class', 'short', 2), ('three_class', 'medium', 3), ('three_class', 'long', 4)
),
c AS (
  SELECT 'binary' AS target, b AS class, count(*) AS n FROM l GROUP BY b
  UNION ALL SELECT 'three_class', t, count(*) FROM l GROUP BY t
)
SELECT d.target, d.class, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM l) AS pct
FROM d LEFT JOIN c ON d.target = c.target AND d.class = c.class
ORDER BY d.pos
