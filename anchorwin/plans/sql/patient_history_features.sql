-- Earlier ICU stays and admissions of each stay's patient that had ended at its intime.
SELECT s.stay_id,
       (SELECT count(*) FROM icu_stays p WHERE p.subject_id = s.subject_id AND p.stay_id <> s.stay_id AND p.outtime <= s.intime) AS prior_icu_stays,
       (SELECT coalesce(sum(CASE WHEN isnan(p.los) THEN 0 ELSE coalesce(p.los, 0) END), 0) FROM icu_stays p
        WHERE p.subject_id = s.subject_id AND p.stay_id <> s.stay_id AND p.outtime <= s.intime) AS prior_icu_days,
       (SELECT (epoch_us(s.intime) - epoch_us(max(p.outtime))) / 86400000000.0 FROM icu_stays p
        WHERE p.subject_id = s.subject_id AND p.stay_id <> s.stay_id AND p.outtime <= s.intime) AS days_since_icu,
       (SELECT p.last_careunit FROM icu_stays p WHERE p.subject_id = s.subject_id AND p.stay_id <> s.stay_id AND p.outtime <= s.intime
        ORDER BY p.outtime DESC, p.stay_id DESC LIMIT 1) AS previous_careunit,
       CAST(EXISTS (SELECT 1 FROM icu_stays p WHERE p.subject_id = s.subject_id AND p.stay_id <> s.stay_id AND p.outtime <= s.intime
                    AND p.hadm_id = s.hadm_id) AS INTEGER) AS returned_same_admission,
       (SELECT count(*) FROM admissions a WHERE a.subject_id = s.subject_id AND a.hadm_id <> s.hadm_id AND a.dischtime <= s.intime) AS prior_admissions
FROM icu_stays s
