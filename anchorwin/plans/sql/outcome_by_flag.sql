-- Box statistics of remaining days after day one for stays with and without each first-day
-- finding flag; every flag and status is listed, with null statistics when empty.
WITH nf AS /*include:note_features*/,
long AS (
  SELECT r, flag, CASE WHEN v = 1 THEN 'Present' ELSE 'Absent' END AS status
  FROM (SELECT s.los - 1 AS r, rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h FROM nf JOIN icu_stays s ON nf.stay_id = s.stay_id WHERE s.los >= 1)
  UNPIVOT (v FOR flag IN (rad_ct_24h, rad_mri_24h, rad_xray_24h, rad_ultrasound_24h, kw_hemorrhage_24h, kw_edema_24h, kw_pneumonia_24h, kw_effusion_24h, kw_stroke_24h, kw_fracture_24h, kw_postop_24h, kw_intubation_24h, kw_line_24h))
),
q AS (
  SELECT flag, status, count(*) AS n, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median,
         quantile_cont(r, 0.75) AS q3
  FROM long GROUP BY flag, status
),
w AS (
  SELECT q.flag, q.status,
         min(l.r) FILTER (WHERE l.r >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         max(l.r) FILTER (WHERE l.r <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q JOIN long l ON q.flag = l.flag AND q.status = l.status
  GROUP BY q.flag, q.status
),
domain AS (
  SELECT f.flag, s.status
  FROM (SELECT unnest(['rad_ct_24h', 'rad_mri_24h', 'rad_xray_24h', 'rad_ultrasound_24h', 'kw_hemorrhage_24h',
                       'kw_edema_24h', 'kw_pneumonia_24h', 'kw_effusion_24h', 'kw_stroke_24h', 'kw_fracture_24h',
                       'kw_postop_24h', 'kw_intubation_24h', 'kw_line_24h']) AS flag) f
  CROSS JOIN (SELECT unnest(['Present', 'Absent']) AS status) s
)
SELECT d.flag, d.status, coalesce(q.n, 0) AS n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker
FROM domain d
LEFT JOIN q ON d.flag = q.flag AND d.status = q.status
LEFT JOIN w ON d.flag = w.flag AND d.status = w.status
