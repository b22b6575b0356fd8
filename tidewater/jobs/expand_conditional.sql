-- One text value for sensor_1 readings, time then level for all others.
SELECT seq, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM readings WHERE sensor_id = 'sensor_1'
UNION ALL SELECT seq, 0, CAST(ts AS VARCHAR) FROM readings WHERE sensor_id IS DISTINCT FROM 'sensor_1'
UNION ALL SELECT seq, 1, CAST(vc AS VARCHAR) FROM readings WHERE sensor_id IS DISTINCT FROM 'sensor_1'
