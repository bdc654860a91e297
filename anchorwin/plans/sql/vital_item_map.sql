-- Chart items whose whole label, in any case, names one of six vital signs.
WITH names(name, vital) AS (VALUES
  ('heart rate', 'heart_rate'),
  ('non invasive blood pressure systolic', 'sbp'), ('arterial blood pressure systolic', 'sbp'),
  ('non invasive blood pressure diastolic', 'dbp'), ('arterial blood pressure diastolic', 'dbp'),
  ('respiratory rate', 'resp_rate'),
  ('temperature celsius', 'temperature'), ('temperature fahrenheit', 'temperature'),
  ('spo2', 'spo2'), ('o2 saturation pulseoxymetry', 'spo2'),
  ('o2 saturation pulseoxymetry alarm - high', 'spo2'), ('o2 saturation pulseoxymetry alarm - low', 'spo2'))
SELECT itemid, label, vital, CAST(label = 'Temperature Fahrenheit' AS INT) AS is_fahrenheit
FROM d_items JOIN names ON lower(label) = name
