-- Blood lab items mapped to thirteen concepts; the first matching label substring wins.
SELECT itemid, label, fluid, lab_name FROM (
  SELECT itemid, label, fluid,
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
  FROM d_labitems
  WHERE lower(fluid) = 'blood'
) m WHERE lab_name IS NOT NULL
