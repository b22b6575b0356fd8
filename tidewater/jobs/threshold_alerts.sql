-- Readings above the latest global threshold set at or before their arrival (100000 before any).
WITH c AS (SELECT set_at, max(change_id) AS change_id, arg_max(threshold, change_id) AS threshold
           FROM thresholds WHERE sensor_id IS NULL AND threshold IS NOT NULL GROUP BY set_at),
r AS (SELECT r.seq, r.sensor_id, r.vc, coalesce(c.threshold, 100000) AS threshold, c.change_id
      FROM (SELECT * FROM readings WHERE vc IS NOT NULL) r ASOF LEFT JOIN c ON r.arrival_time >= c.set_at)
SELECT * FROM r WHERE vc > threshold
