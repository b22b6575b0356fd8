-- Usable readings with unified sensor ids, the first delivery of each.
WITH c AS (SELECT seq, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
                  ts, vc, arrival_time, source FROM readings)
SELECT * FROM c WHERE sensor_id <> '' AND ts IS NOT NULL AND vc <> -1
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, vc, source ORDER BY seq) = 1
