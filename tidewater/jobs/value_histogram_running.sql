-- For every reading, the changed histogram entry: occurrences so far of its (sensor, level).
SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id, vc ORDER BY seq) AS occurrences
FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
