-- Silence deadlines 10 s after each reading that the sensor's next reading did not cancel.
WITH r AS (
  SELECT seq, sensor_id, epoch_us(arrival_time) AS arr,
         lead(epoch_us(arrival_time)) OVER (PARTITION BY sensor_id ORDER BY seq) AS nxt
  FROM readings WHERE sensor_id IS NOT NULL),
h AS (SELECT max(epoch_us(arrival_time)) AS hz FROM readings)
SELECT sensor_id, seq, make_timestamp(arr + 10000000) AS deadline
FROM r, h
WHERE CASE WHEN nxt IS NOT NULL THEN nxt > arr + 10000000 ELSE arr + 10000000 < hz END
