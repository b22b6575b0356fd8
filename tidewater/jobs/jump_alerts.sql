-- Readings whose level differs from the sensor's previous level (0 at first) by more than 10.
WITH r AS (
  SELECT seq, sensor_id, vc, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL)
SELECT seq, sensor_id, vc, prev FROM r WHERE abs(vc - prev) > 10
