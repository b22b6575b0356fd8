-- Each sensor's reading with the greatest ts, the greatest seq among equal ts.
SELECT sensor_id, arg_max(seq, (ts, seq)) AS seq, max(ts) AS ts, arg_max(vc, (ts, seq)) AS vc
FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY sensor_id
