-- Every stay with patient and admission context and admission timing features.
SELECT s.stay_id, s.subject_id, s.hadm_id, s.first_careunit, s.admission_type, s.admission_location,
       a.admission_type AS admission_type_adm, a.admission_location AS admission_location_adm,
       p.gender, p.anchor_age, a.insurance, a.language, a.marital_status, a.race,
       (epoch_us(s.intime) - epoch_us(a.admittime)) / 3600000000.0 AS hours_from_hosp_admit_to_icu,
       (epoch_us(a.edouttime) - epoch_us(a.edregtime)) / 3600000000.0 AS ed_length_hours,
       CAST(hour(s.intime) AS INTEGER) AS icu_admit_hour,
       CASE WHEN dayofweek(s.intime) IN (0, 6) THEN 1 ELSE 0 END AS icu_admit_weekend
FROM icu_stays s
LEFT JOIN icu_patients p ON s.subject_id = p.subject_id
LEFT JOIN admissions a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
