-- The first delivery of each (sensor_id, ts, vc, source).
SELECT seq, sensor_id, ts, vc, arrival_time, source FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, vc, source ORDER BY seq) AS k FROM readings)
WHERE k = 1
