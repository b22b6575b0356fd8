-- Each sensor's last level at every fifth minute, if that reading is less than an hour old.
WITH c AS (SELECT seq, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
                  ts, vc, arrival_time, source FROM readings),
k AS (SELECT * FROM c WHERE sensor_id <> '' AND ts IS NOT NULL AND vc <> -1
      QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, vc, source ORDER BY seq) = 1),
g AS (SELECT *, unnest(range(((ts + 299999) // 300000) * 300000, ts + 3600000, 300000)) AS grid_ts FROM k)
SELECT sensor_id, grid_ts, vc, ts FROM g
QUALIFY row_number() OVER (PARTITION BY sensor_id, grid_ts ORDER BY ts DESC, seq DESC) = 1
