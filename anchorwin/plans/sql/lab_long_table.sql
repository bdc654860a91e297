-- Mapped blood lab results inside a stay's first 24 hours, joined through the admission.
WITH items AS (
  SELECT itemid,
    CASE
      WHEN lower(label) LIKE '%creatinine%' THEN 'creat'
      WHEN lower(label) LIKE '%urea nitrogen%' THEN 'bun'
      WHEN lower(label) LIKE '%sodium%' THEN 'na'
      WHEN lower(label) LIKE '%potassium%' THEN 'k'
      WHEN lower(label) LIKE '%chloride%' THEN 'cl'
      WHEN lower(label) LIKE '%bicarbonate%' THEN 'hco3'
      WHEN lower(label) LIKE '%glucose%' THEN 'glucose'
      WHEN lower(label) LIKE '%white blood cells%' THEN 'wbc'
      WHEN lower(label) LIKE '%hemoglobin%' THEN 'hgb'
      WHEN lower(label) LIKE '%hematocrit%' THEN 'hct'
      WHEN lower(label) LIKE '%platelet count%' THEN 'plt'
      WHEN lower(label) LIKE '%lactate%' THEN 'lactate'
      WHEN lower(label) LIKE '%anion gap%' THEN 'anion_gap'
    END AS lab_name
  FROM d_labitems WHERE lower(fluid) = 'blood'
)
SELECT s.subject_id, s.hadm_id, s.stay_id, l.charttime, l.itemid, i.lab_name, l.valuenum
FROM labevents l
JOIN items i ON l.itemid = i.itemid
JOIN icu_stays s ON l.hadm_id = s.hadm_id
WHERE i.lab_name IS NOT NULL AND l.valuenum IS NOT NULL
  AND l.charttime >= s.intime AND l.charttime < s.intime + INTERVAL 24 HOUR
  AND l.charttime <= s.outtime
