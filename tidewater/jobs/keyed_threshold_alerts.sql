-- Readings above the latest threshold of their own sensor set at or before their arrival.
WITH c AS (SELECT sensor_id, set_at, max(change_id) AS change_id, arg_max(threshold, change_id) AS threshold
           FROM thresholds WHERE sensor_id IS NOT NULL AND threshold IS NOT NULL GROUP BY sensor_id, set_at),
r AS (SELECT r.seq, r.sensor_id, r.vc, coalesce(c.threshold, 100000) AS threshold, c.change_id
      FROM (SELECT * FROM readings WHERE vc IS NOT NULL AND sensor_id IS NOT NULL) r
      ASOF LEFT JOIN c ON r.sensor_id = c.sensor_id AND r.arrival_time >= c.set_at)
SELECT * FROM r WHERE vc > threshold
