-- The renamed readings view filtered to sensor_1.
SELECT sensor_id AS id, ts, vc FROM readings WHERE sensor_id = 'sensor_1'
