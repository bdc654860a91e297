-- First-day radiology note features for every stay. Word boundaries are written out
-- as "start or non-word character" so that letters of any script count as word characters.
WITH kept AS (
  SELECT n.stay_id, n.charttime, n.text, lower(n.text) AS t
  FROM icu_radiology_notes n JOIN icu_stays s ON n.stay_id = s.stay_id
  WHERE n.charttime >= s.intime AND n.charttime < s.intime + INTERVAL 24 HOUR
),
agg AS (
  SELECT stay_id,
    max(CASE WHEN regexp_matches(t, '(^|[^\p{L}\p{N}_])ct($|[^\p{L}\p{N}_])|computed tomography') THEN 1 ELSE 0 END) AS rad_ct_24h,
    max(CASE WHEN regexp_matches(t, '(^|[^\p{L}\p{N}_])mri($|[^\p{L}\p{N}_])|magnetic resonance') THEN 1 ELSE 0 END) AS rad_mri_24h,
    max(CASE WHEN regexp_matches(t, 'x-ray|xray|radiograph|portable chest|pa and lateral|ap portable') THEN 1 ELSE 0 END) AS rad_xray_24h,
    max(CASE WHEN regexp_matches(t, 'ultrasound|(^|[^\p{L}\p{N}_])u/s($|[^\p{L}\p{N}_])|(^|[^\p{L}\p{N}_])us($|[^\p{L}\p{N}_])|sonograph') THEN 1 ELSE 0 END) AS rad_ultrasound_24h,
    max(CASE WHEN regexp_matches(t, 'hemorrhage|haemorrhage|bleed|hematoma|haematoma') THEN 1 ELSE 0 END) AS kw_hemorrhage_24h,
    max(CASE WHEN regexp_matches(t, 'edema|oedema|swelling') THEN 1 ELSE 0 END) AS kw_edema_24h,
    max(CASE WHEN regexp_matches(t, 'pneumonia|consolidation') THEN 1 ELSE 0 END) AS kw_pneumonia_24h,
    max(CASE WHEN regexp_matches(t, 'effusion') THEN 1 ELSE 0 END) AS kw_effusion_24h,
    max(CASE WHEN regexp_matches(t, 'stroke|infarct|ischemi') THEN 1 ELSE 0 END) AS kw_stroke_24h,
    max(CASE WHEN regexp_matches(t, 'fracture') THEN 1 ELSE 0 END) AS kw_fracture_24h,
    max(CASE WHEN regexp_matches(t, 'postop|post-op|post operative|postoperative') THEN 1 ELSE 0 END) AS kw_postop_24h,
    max(CASE WHEN regexp_matches(t, 'intubat|endotracheal tube|ett($|[^\p{L}\p{N}_])') THEN 1 ELSE 0 END) AS kw_intubation_24h,
    max(CASE WHEN regexp_matches(t, 'central line|picc|catheter|ng tube|enteric tube|chest tube') THEN 1 ELSE 0 END) AS kw_line_24h,
    count(*) AS rad_note_count_24h,
    string_agg(text, chr(10) || chr(10) ORDER BY charttime, text) FILTER (WHERE text IS NOT NULL AND text <> '') AS rad_text_24h
  FROM kept
  GROUP BY stay_id
)
SELECT s.stay_id,
  coalesce(a.rad_ct_24h, 0) AS rad_ct_24h, coalesce(a.rad_mri_24h, 0) AS rad_mri_24h,
  coalesce(a.rad_xray_24h, 0) AS rad_xray_24h, coalesce(a.rad_ultrasound_24h, 0) AS rad_ultrasound_24h,
  coalesce(a.kw_hemorrhage_24h, 0) AS kw_hemorrhage_24h, coalesce(a.kw_edema_24h, 0) AS kw_edema_24h,
  coalesce(a.kw_pneumonia_24h, 0) AS kw_pneumonia_24h, coalesce(a.kw_effusion_24h, 0) AS kw_effusion_24h,
  coalesce(a.kw_stroke_24h, 0) AS kw_stroke_24h, coalesce(a.kw_fracture_24h, 0) AS kw_fracture_24h,
  coalesce(a.kw_postop_24h, 0) AS kw_postop_24h, coalesce(a.kw_intubation_24h, 0) AS kw_intubation_24h,
  coalesce(a.kw_line_24h, 0) AS kw_line_24h,
  coalesce(a.rad_note_count_24h, 0) AS rad_note_count_24h,
  CASE WHEN coalesce(a.rad_note_count_24h, 0) > 0 THEN 1 ELSE 0 END AS has_rad_24h,
  coalesce(a.rad_text_24h, '') AS rad_text_24h
FROM icu_stays s LEFT JOIN agg a ON s.stay_id = a.stay_id
