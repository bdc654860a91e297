-- Lab text values parsed as decimal numbers, compared with the stored number.
SELECT labevent_id, value, valuenum, value_parsed,
       CASE WHEN value_parsed IS NOT NULL AND valuenum IS NOT NULL THEN
            CASE WHEN abs(value_parsed - valuenum) <= 1e-9 * greatest(abs(value_parsed), abs(valuenum)) THEN 1 ELSE 0 END
       END AS agrees
FROM (
  SELECT labevent_id, value, valuenum,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value_parsed
  FROM labevents
) p
