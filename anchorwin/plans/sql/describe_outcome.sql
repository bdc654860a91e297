-- Count, mean, quartiles, 90th percentile and maximum of ICU length of stay.
SELECT count(los) AS n, avg(los) AS mean_los,
       quantile_cont(los, 0.25) AS p25, quantile_cont(los, 0.5) AS median,
       quantile_cont(los, 0.75) AS p75, quantile_cont(los, 0.9) AS p90, max(los) AS max_los
FROM icu_stays WHERE los IS NOT NULL AND NOT isnan(los)
