-- Class-balancing weights n / (2 * n_class) of the short-versus-longer task.
WITH l AS (
  SELECT stay_id, CASE WHEN los <= 2 THEN 'short' ELSE 'longer' END AS binary_class
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
)
SELECT stay_id, binary_class,
       (count(*) OVER ()) / (2.0 * count(*) OVER (PARTITION BY binary_class)) AS weight
FROM l
