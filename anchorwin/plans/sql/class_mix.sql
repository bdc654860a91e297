-- Short, medium and long shares inside each of the six largest care units.
WITH v AS (
  SELECT first_careunit, CASE WHEN los < 2 THEN 'short' WHEN los <= 5 THEN 'medium' ELSE 'long' END AS class
  FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
),
u AS (SELECT first_careunit, CAST(row_number() OVER (ORDER BY count(*) DESC, first_careunit) AS INTEGER) AS ord, count(*) AS total
      FROM v WHERE first_careunit IS NOT NULL GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 6),
k(class, pos) AS (VALUES ('short', 0), ('medium', 1), ('long', 2))
SELECT u.first_careunit, k.class, u.ord,
       CAST((SELECT count(*) FROM v WHERE v.first_careunit = u.first_careunit AND v.class = k.class) AS BIGINT) AS n,
       (SELECT count(*) FROM v WHERE v.first_careunit = u.first_careunit AND v.class = k.class) / u.total::DOUBLE AS share
FROM u CROSS JOIN k ORDER BY u.ord, k.pos
