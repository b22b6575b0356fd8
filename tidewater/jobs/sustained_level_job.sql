-- Sensors that stayed above their own threshold (100000 before any) for ten minutes.
WITH c AS (SELECT sensor_id, set_at, arg_max(threshold, change_id) AS threshold
           FROM thresholds WHERE sensor_id IS NOT NULL AND threshold IS NOT NULL GROUP BY ALL),
h AS (SELECT r.*, r.vc > coalesce(c.threshold, 100000) AS high
      FROM (SELECT * FROM readings WHERE vc IS NOT NULL AND sensor_id IS NOT NULL) r
      ASOF LEFT JOIN c ON r.sensor_id = c.sensor_id AND r.arrival_time >= c.set_at),
b AS (SELECT sensor_id, seq, arrival_time + INTERVAL 10 MINUTE AS due_at, high, lag(high) OVER (PARTITION BY sensor_id ORDER BY seq) AS before
      FROM h)
SELECT b.sensor_id, b.seq, b.due_at, count(*) AS n, max(h.vc) AS vc_max
FROM b JOIN h ON h.sensor_id = b.sensor_id AND h.seq >= b.seq AND h.arrival_time <= b.due_at
WHERE b.high AND b.before IS NOT TRUE AND b.due_at < (SELECT max(arrival_time) FROM readings)
GROUP BY ALL HAVING bool_and(h.high)
