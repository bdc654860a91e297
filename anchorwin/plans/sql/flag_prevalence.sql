-- Percent of stays with each first-day finding flag by stay-length bucket (every bucket,
-- empty ones with n = 0) and by first care unit (null unit kept as a group).
WITH nf AS /*include:note_features*/,
base AS (
  SELECT nf.*, s.first_careunit,
         CASE WHEN s.los >= 0 AND s.los < 1 THEN '<1 day' WHEN s.los >= 1 AND s.los < 3 THEN '1-3 days'
              WHEN s.los >= 3 AND s.los < 7 THEN '3-7 days' WHEN s.los >= 7 THEN '7+ days' END AS los_bucket
  FROM nf JOIN icu_stays s ON nf.stay_id = s.stay_id
  WHERE s.los IS NOT NULL AND NOT isnan(s.los)
),
long AS (
  UNPIVOT (SELECT los_bucket, first_careunit, rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h FROM base)
  ON rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h INTO NAME flag VALUE v
),
buckets AS (SELECT * FROM (VALUES ('<1 day'), ('1-3 days'), ('3-7 days'), ('7+ days')) b(group_value)),
flags AS (SELECT unnest(['rad_ct_24h', 'rad_mri_24h', 'rad_xray_24h', 'rad_ultrasound_24h', 'kw_hemorrhage_24h',
                         'kw_edema_24h', 'kw_pneumonia_24h', 'kw_effusion_24h', 'kw_stroke_24h', 'kw_fracture_24h',
                         'kw_postop_24h', 'kw_intubation_24h', 'kw_line_24h']) AS flag)
SELECT 'los_bucket' AS grouping, b.group_value, f.flag, count(l.v) AS n, 100.0 * avg(l.v) AS pct
FROM buckets b CROSS JOIN flags f
LEFT JOIN long l ON l.los_bucket = b.group_value AND l.flag = f.flag
GROUP BY b.group_value, f.flag
UNION ALL
SELECT 'first_careunit', first_careunit, flag, count(*), 100.0 * avg(v)
FROM long GROUP BY first_careunit, flag
