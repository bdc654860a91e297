-- Percent of stays lasting at least a day with each first-day finding flag, most common first.
WITH nf AS /*include:note_features*/,
long AS (
  UNPIVOT (SELECT rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h FROM nf JOIN icu_stays s ON nf.stay_id = s.stay_id WHERE s.los >= 1)
  ON rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h INTO NAME flag VALUE v
)
SELECT flag, 100.0 * avg(v) AS pct,
       CAST(row_number() OVER (ORDER BY 100.0 * avg(v) DESC NULLS LAST, flag) AS INTEGER) AS ord
FROM long GROUP BY flag
