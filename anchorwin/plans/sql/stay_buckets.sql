-- Stay length, age and first-day note-count buckets of every stay.
WITH nc AS (
  SELECT s.stay_id, count(n.stay_id) AS note_count
  FROM icu_stays s LEFT JOIN icu_radiology_notes n
    ON n.stay_id = s.stay_id AND n.charttime >= s.intime AND n.charttime < s.intime + INTERVAL 24 HOUR
  GROUP BY s.stay_id
),
b AS (
  SELECT s.stay_id, s.los, p.anchor_age, nc.note_count
  FROM icu_stays s LEFT JOIN icu_patients p ON s.subject_id = p.subject_id
  LEFT JOIN nc ON nc.stay_id = s.stay_id
)
SELECT stay_id,
  CASE WHEN los >= 0 AND los < 1 THEN '<1 day' WHEN los >= 1 AND los < 3 THEN '1-3 days'
       WHEN los >= 3 AND los < 7 THEN '3-7 days' WHEN los >= 7 AND los < 'inf'::DOUBLE THEN '7+ days' END AS los_bucket,
  CAST(CASE WHEN los >= 0 AND los < 1 THEN 0 WHEN los >= 1 AND los < 3 THEN 1
       WHEN los >= 3 AND los < 7 THEN 2 WHEN los >= 7 AND los < 'inf'::DOUBLE THEN 3 END AS INTEGER) AS los_ord,
  CASE WHEN anchor_age >= 0 AND anchor_age < 40 THEN '<40' WHEN anchor_age >= 40 AND anchor_age < 60 THEN '40-59'
       WHEN anchor_age >= 60 AND anchor_age < 75 THEN '60-74' WHEN anchor_age >= 75 AND anchor_age < 200 THEN '75+' END AS age_bucket,
  CAST(CASE WHEN anchor_age >= 0 AND anchor_age < 40 THEN 0 WHEN anchor_age >= 40 AND anchor_age < 60 THEN 1
       WHEN anchor_age >= 60 AND anchor_age < 75 THEN 2 WHEN anchor_age >= 75 AND anchor_age < 200 THEN 3 END AS INTEGER) AS age_ord,
  CAST(note_count AS BIGINT) AS note_count,
  CASE WHEN note_count > -1 AND note_count <= 0 THEN '0' WHEN note_count > 0 AND note_count <= 1 THEN '1'
       WHEN note_count > 1 AND note_count <= 2 THEN '2' WHEN note_count > 2 AND note_count <= 100 THEN '3+' END AS note_bucket,
  CAST(CASE WHEN note_count > -1 AND note_count <= 0 THEN 0 WHEN note_count > 0 AND note_count <= 1 THEN 1
       WHEN note_count > 1 AND note_count <= 2 THEN 2 WHEN note_count > 2 AND note_count <= 100 THEN 3 END AS INTEGER) AS note_ord
FROM b
