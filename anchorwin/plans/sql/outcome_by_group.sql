-- Count, mean and median stay length per value of six groupings, null kept as a group.
WITH nc AS (
  SELECT s.stay_id, count(n.stay_id) AS note_count
  FROM icu_stays s LEFT JOIN icu_radiology_notes n
    ON n.stay_id = s.stay_id AND n.charttime >= s.intime AND n.charttime < s.intime + INTERVAL 24 HOUR
  GROUP BY s.stay_id
),
b AS (
  SELECT s.los, p.gender, s.first_careunit, s.admission_type, s.admission_location,
    CASE WHEN p.anchor_age >= 0 AND p.anchor_age < 40 THEN '<40' WHEN p.anchor_age >= 40 AND p.anchor_age < 60 THEN '40-59'
         WHEN p.anchor_age >= 60 AND p.anchor_age < 75 THEN '60-74' WHEN p.anchor_age >= 75 AND p.anchor_age < 200 THEN '75+' END AS age_bucket,
    CASE WHEN nc.note_count <= 0 THEN '0' WHEN nc.note_count <= 1 THEN '1'
         WHEN nc.note_count <= 2 THEN '2' WHEN nc.note_count <= 100 THEN '3+' END AS note_bucket
  FROM icu_stays s LEFT JOIN icu_patients p ON s.subject_id = p.subject_id
  LEFT JOIN nc ON nc.stay_id = s.stay_id
  WHERE s.los IS NOT NULL AND NOT isnan(s.los)
),
long AS (
  SELECT 'age_bucket' AS grouping, age_bucket AS group_value, los FROM b
  UNION ALL SELECT 'gender', gender, los FROM b
  UNION ALL SELECT 'first_careunit', first_careunit, los FROM b
  UNION ALL SELECT 'admission_type', admission_type, los FROM b
  UNION ALL SELECT 'admission_location', admission_location, los FROM b
  UNION ALL SELECT 'note_bucket', note_bucket, los FROM b
)
SELECT grouping, group_value, count(*) AS n, avg(los) AS mean_los, quantile_cont(los, 0.5) AS median_los
FROM long GROUP BY grouping, group_value
