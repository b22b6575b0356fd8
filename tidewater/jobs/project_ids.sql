-- Each reading's sensor id.
SELECT seq, sensor_id FROM readings
