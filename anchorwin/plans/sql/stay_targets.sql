-- Regression, classification and survival targets of stays with a known length.
SELECT stay_id, subject_id, los,
       CASE WHEN los >= 1 THEN los - 1 END AS remaining_days,
       CASE WHEN los >= 1 THEN ln(1 + (los - 1)) END AS log_remaining,
       CASE WHEN los <= 2 THEN 'short' ELSE 'longer' END AS binary_class,
       CASE WHEN los < 2 THEN 'short' WHEN los <= 5 THEN 'medium' ELSE 'long' END AS three_class,
       CASE WHEN los >= 1 THEN 1 ELSE 0 END AS eligible_24h,
       CASE WHEN los >= 1 THEN los - 1 END AS duration_days,
       CASE WHEN los >= 1 THEN 1 END AS event_observed
FROM icu_stays
WHERE los IS NOT NULL AND NOT isnan(los)
