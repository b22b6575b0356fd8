-- The rows the JDBC job inserts: id, ts and the level as decimal text.
SELECT sensor_id AS id, ts, CAST(vc AS VARCHAR) AS vc FROM readings
