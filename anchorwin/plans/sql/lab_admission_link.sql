-- Each lab result with the admission and ICU stay in which it was drawn.
WITH found AS (
  SELECT l.labevent_id, a.hadm_id AS found_id
  FROM labevents l JOIN admissions a ON a.subject_id = l.subject_id
   AND l.charttime BETWEEN least(a.admittime, coalesce(a.edregtime, a.admittime)) AND a.dischtime
  WHERE l.hadm_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY l.labevent_id ORDER BY a.admittime DESC, a.hadm_id DESC) = 1
), linked AS (
  SELECT l.labevent_id, l.hadm_id, l.charttime, coalesce(l.hadm_id, f.found_id) AS linked_hadm_id,
         CASE WHEN l.hadm_id IS NOT NULL THEN 'recorded' WHEN f.found_id IS NOT NULL THEN 'recovered' ELSE 'none' END AS link
  FROM labevents l LEFT JOIN found f USING (labevent_id)
)
SELECT k.labevent_id, k.hadm_id, k.linked_hadm_id, s.stay_id, k.link
FROM linked k LEFT JOIN icu_stays s ON s.hadm_id = k.linked_hadm_id AND k.charttime BETWEEN s.intime AND s.outtime
QUALIFY row_number() OVER (PARTITION BY k.labevent_id ORDER BY s.intime DESC NULLS LAST, s.stay_id DESC) = 1
