-- Thirteen blood labs by seven first-day statistics per stay: minimum, maximum, mean,
-- sample deviation, first and last value (earliest and latest time, ties by value) and count.
WITH long AS /*include:lab_long_table*/,
s AS (
  SELECT stay_id, lab_name, min(valuenum) AS min, max(valuenum) AS max, avg(valuenum) AS mean,
         stddev_samp(valuenum) AS std,
         (list(valuenum ORDER BY charttime, valuenum))[1] AS first,
         (list(valuenum ORDER BY charttime DESC, valuenum DESC))[1] AS last,
         count(*) AS count
  FROM long GROUP BY stay_id, lab_name
),
wide AS (
  PIVOT s ON lab_name IN ('creat', 'bun', 'na', 'k', 'cl', 'hco3', 'glucose', 'wbc', 'hgb', 'hct', 'plt',
                          'lactate', 'anion_gap')
  USING first(min) AS min, first(max) AS max, first(mean) AS mean, first(std) AS std,
        first(first) AS first, first(last) AS last, first(count) AS count
  GROUP BY stay_id
)
SELECT stay_id, COLUMNS(* EXCLUDE (stay_id)) AS 'lab_\0' FROM wide
