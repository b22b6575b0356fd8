-- Jump (limit 10, previous level from 0), global threshold (as of arrival, default 100000)
-- and silence (10 s without a next reading) alerts in one table.
WITH j AS (
  SELECT seq, sensor_id, vc, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
c AS (SELECT set_at, max(change_id) AS change_id, arg_max(threshold, change_id) AS threshold
      FROM thresholds WHERE sensor_id IS NULL AND threshold IS NOT NULL GROUP BY set_at),
t AS (SELECT r.seq, r.sensor_id, r.vc, coalesce(c.threshold, 100000) AS threshold
      FROM (SELECT * FROM readings WHERE vc IS NOT NULL) r ASOF LEFT JOIN c ON r.arrival_time >= c.set_at),
s AS (
  SELECT seq, sensor_id, epoch_us(arrival_time) AS arr,
         lead(epoch_us(arrival_time)) OVER (PARTITION BY sensor_id ORDER BY seq) AS nxt
  FROM readings WHERE sensor_id IS NOT NULL),
h AS (SELECT max(epoch_us(arrival_time)) AS hz FROM readings)
SELECT 'jump' AS kind, seq, sensor_id, vc FROM j WHERE abs(vc - prev) > 10
UNION ALL SELECT 'threshold', seq, sensor_id, vc FROM t WHERE vc > threshold
UNION ALL SELECT 'silence', seq, sensor_id, NULL FROM s, h
  WHERE CASE WHEN nxt IS NOT NULL THEN nxt > arr + 10000000 ELSE arr + 10000000 < hz END
