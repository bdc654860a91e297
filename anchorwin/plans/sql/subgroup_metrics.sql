-- Size, accuracy at score >= 0.5 and ROC area of the admission-hour score in the six largest units.
WITH s AS (
  SELECT first_careunit, CASE WHEN los <= 2 THEN 1 ELSE 0 END AS label,
         round_even(hour(intime) / 23.0, 2) AS score
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
u AS (SELECT first_careunit, row_number() OVER (ORDER BY count(*) DESC, first_careunit) AS pu FROM s
      WHERE first_careunit IS NOT NULL GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 6),
pairs AS (
  SELECT p.first_careunit,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS npairs
  FROM s p JOIN s n ON p.first_careunit = n.first_careunit AND p.label = 1 AND n.label = 0
  GROUP BY p.first_careunit
)
SELECT u.first_careunit, count(*) AS n,
       avg(CASE WHEN (CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END) = s.label THEN 1.0 ELSE 0.0 END) AS accuracy,
       any_value(pairs.wins / pairs.npairs) AS auc
FROM u JOIN s ON s.first_careunit = u.first_careunit
LEFT JOIN pairs ON pairs.first_careunit = u.first_careunit
GROUP BY u.first_careunit, u.pu ORDER BY u.pu
