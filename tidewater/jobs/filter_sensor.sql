-- Readings of exactly sensor_1.
SELECT seq, sensor_id, ts, vc FROM readings WHERE sensor_id = 'sensor_1'
