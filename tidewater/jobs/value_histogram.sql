-- Occurrences of each level per sensor.
SELECT sensor_id, vc, count(*) AS occurrences
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
GROUP BY sensor_id, vc
