-- Admission context of stays lasting at least a day: numerics median-filled then
-- standardised with the population deviation (0 when constant), categories filled
-- with their most frequent value (smallest on ties).
WITH ctx AS (
  SELECT s.stay_id, CAST(p.anchor_age AS DOUBLE) AS anchor_age,
         (epoch_us(s.intime) - epoch_us(a.admittime)) / 3600000000.0 AS hours_from_hosp_admit_to_icu,
         (epoch_us(a.edouttime) - epoch_us(a.edregtime)) / 3600000000.0 AS ed_length_hours,
         CAST(hour(s.intime) AS DOUBLE) AS icu_admit_hour,
         p.gender, s.first_careunit, s.admission_type, s.admission_location,
         a.insurance, a.language, a.marital_status, a.race
  FROM icu_stays s
  LEFT JOIN icu_patients p ON s.subject_id = p.subject_id
  LEFT JOIN admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  WHERE s.los >= 1
),
med AS (
  SELECT median(anchor_age) AS m1, median(hours_from_hosp_admit_to_icu) AS m2,
         median(ed_length_hours) AS m3, median(icu_admit_hour) AS m4
  FROM ctx
),
modes AS (
  SELECT
    (SELECT gender FROM ctx WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS gender,
    (SELECT first_careunit FROM ctx WHERE first_careunit IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS first_careunit,
    (SELECT admission_type FROM ctx WHERE admission_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS admission_type,
    (SELECT admission_location FROM ctx WHERE admission_location IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS admission_location,
    (SELECT insurance FROM ctx WHERE insurance IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS insurance,
    (SELECT language FROM ctx WHERE language IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS language,
    (SELECT marital_status FROM ctx WHERE marital_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS marital_status,
    (SELECT race FROM ctx WHERE race IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS race
),
filled AS (
  SELECT c.stay_id,
         coalesce(c.anchor_age, m.m1) AS x1, coalesce(c.hours_from_hosp_admit_to_icu, m.m2) AS x2,
         coalesce(c.ed_length_hours, m.m3) AS x3, coalesce(c.icu_admit_hour, m.m4) AS x4,
         coalesce(c.gender, o.gender) AS gender, coalesce(c.first_careunit, o.first_careunit) AS first_careunit,
         coalesce(c.admission_type, o.admission_type) AS admission_type,
         coalesce(c.admission_location, o.admission_location) AS admission_location,
         coalesce(c.insurance, o.insurance) AS insurance, coalesce(c.language, o.language) AS language,
         coalesce(c.marital_status, o.marital_status) AS marital_status, coalesce(c.race, o.race) AS race
  FROM ctx c, med m, modes o
),
st AS (
  SELECT avg(x1) AS a1, stddev_pop(x1) AS s1, avg(x2) AS a2, stddev_pop(x2) AS s2,
         avg(x3) AS a3, stddev_pop(x3) AS s3, avg(x4) AS a4, stddev_pop(x4) AS s4
  FROM filled
)
SELECT f.stay_id,
       CASE WHEN s1 > 0 THEN (x1 - a1) / s1 ELSE 0.0 END AS anchor_age,
       CASE WHEN s2 > 0 THEN (x2 - a2) / s2 ELSE 0.0 END AS hours_from_hosp_admit_to_icu,
       CASE WHEN s3 > 0 THEN (x3 - a3) / s3 ELSE 0.0 END AS ed_length_hours,
       CASE WHEN s4 > 0 THEN (x4 - a4) / s4 ELSE 0.0 END AS icu_admit_hour,
       gender, first_careunit, admission_type, admission_location, insurance, language, marital_status, race
FROM filled f, st
