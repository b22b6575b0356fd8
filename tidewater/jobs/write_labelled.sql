-- All readings labelled main plus readings above 100 labelled high.
SELECT 'main' AS label, seq, sensor_id, ts, vc FROM readings
UNION ALL SELECT 'high', seq, sensor_id, ts, vc FROM readings WHERE vc > 100
