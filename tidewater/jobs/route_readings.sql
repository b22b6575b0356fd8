-- Readings routed to side1 (sensor_1), side2 (sensor_2) or main.
SELECT seq, CASE WHEN sensor_id = 'sensor_1' THEN 'side1' WHEN sensor_id = 'sensor_2' THEN 'side2' ELSE 'main' END AS route,
       sensor_id, ts, vc
FROM readings
