-- Whether each stay has any note charted in its first 24 hours (no outtime cap).
SELECT s.stay_id,
       CASE WHEN EXISTS (SELECT 1 FROM icu_radiology_notes n
                         WHERE n.stay_id = s.stay_id AND n.charttime >= s.intime
                           AND n.charttime < s.intime + INTERVAL 24 HOUR) THEN 1 ELSE 0 END AS has_note_24h
FROM icu_stays s
