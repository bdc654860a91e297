-- Row census of the raw tables: rows, and rows whose first (key) column is null.
SELECT 'icu_stays' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE stay_id IS NULL) AS null_key_rows FROM icu_stays
UNION ALL SELECT 'icu_patients', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM icu_patients
UNION ALL SELECT 'admissions', count(*), count(*) FILTER (WHERE hadm_id IS NULL) FROM admissions
UNION ALL SELECT 'd_items', count(*), count(*) FILTER (WHERE itemid IS NULL) FROM d_items
UNION ALL SELECT 'chartevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM chartevents
UNION ALL SELECT 'd_labitems', count(*), count(*) FILTER (WHERE itemid IS NULL) FROM d_labitems
UNION ALL SELECT 'labevents', count(*), count(*) FILTER (WHERE labevent_id IS NULL) FROM labevents
UNION ALL SELECT 'inputevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM inputevents
UNION ALL SELECT 'outputevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM outputevents
UNION ALL SELECT 'prescriptions', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM prescriptions
UNION ALL SELECT 'procedureevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM procedureevents
UNION ALL SELECT 'icu_radiology_notes', count(*), count(*) FILTER (WHERE note_id IS NULL) FROM icu_radiology_notes
