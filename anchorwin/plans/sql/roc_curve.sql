-- ROC points of the admission-hour score per care unit, from (0, 0), redundant points dropped.
WITH s AS (
  SELECT first_careunit, CASE WHEN los <= 2 THEN 1 ELSE 0 END AS label, round_even(hour(intime) / 23.0, 2) AS score
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
c AS (
  SELECT first_careunit, score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY first_careunit, score
),
r AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY first_careunit ORDER BY score DESC) AS cp,
    sum(neg) OVER (PARTITION BY first_careunit ORDER BY score DESC) AS cn,
    sum(pos) OVER (PARTITION BY first_careunit) AS p_all,
    sum(neg) OVER (PARTITION BY first_careunit) AS n_all,
    row_number() OVER (PARTITION BY first_careunit ORDER BY score DESC) AS i,
    count(*) OVER (PARTITION BY first_careunit) AS m,
    lead(pos) OVER (PARTITION BY first_careunit ORDER BY score DESC) AS np,
    lead(neg) OVER (PARTITION BY first_careunit ORDER BY score DESC) AS nn
  FROM c
),
k AS (
  SELECT first_careunit, score, cp, cn, p_all, n_all FROM r
  WHERE NOT (i < m AND np = pos AND nn = neg)
)
SELECT first_careunit, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM c GROUP BY first_careunit
UNION ALL
SELECT first_careunit, CAST(row_number() OVER (PARTITION BY first_careunit ORDER BY score DESC) AS INTEGER),
       score, CASE WHEN n_all > 0 THEN cn / n_all ELSE 0.0 END, CASE WHEN p_all > 0 THEN cp / p_all ELSE 0.0 END
FROM k
