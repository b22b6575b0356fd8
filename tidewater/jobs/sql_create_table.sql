-- The declared id, ts, vc table over the readings files.
SELECT sensor_id AS id, ts, vc FROM readings
