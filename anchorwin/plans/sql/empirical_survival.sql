-- Share of stays still in the unit after each sorted stay length (up to 15 days), five largest units.
WITH u AS (SELECT first_careunit FROM icu_stays WHERE first_careunit IS NOT NULL
           GROUP BY first_careunit ORDER BY count(*) DESC, first_careunit LIMIT 5),
v AS (
  SELECT s.first_careunit, s.los FROM icu_stays s JOIN u ON s.first_careunit = u.first_careunit
  WHERE s.los IS NOT NULL AND NOT isnan(s.los) AND s.los <= 15
)
SELECT first_careunit, CAST(row_number() OVER (PARTITION BY first_careunit ORDER BY los) AS BIGINT) AS position, los,
       1 - row_number() OVER (PARTITION BY first_careunit ORDER BY los) / count(*) OVER (PARTITION BY first_careunit)::DOUBLE AS survival
FROM v
