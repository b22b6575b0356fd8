-- Readings of the watched sensor with its label.
SELECT seq, sensor_id, ts, vc, 'hot' AS label FROM readings WHERE sensor_id = 'sensor_1'
