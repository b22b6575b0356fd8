-- Jump alerts and how many other sensors of the gateway jumped within a minute.
WITH c AS (SELECT seq, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
                  ts, vc, arrival_time, source FROM readings),
k AS (SELECT * FROM c WHERE sensor_id <> '' AND ts IS NOT NULL AND vc <> -1
      QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, vc, source ORDER BY seq) = 1),
a AS (SELECT * FROM k QUALIFY abs(vc - coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0)) > 10)
SELECT a.seq, a.sensor_id, a.source, a.ts, a.vc, count(DISTINCT o.sensor_id) AS confirmed_by
FROM a LEFT JOIN a AS o ON o.source = a.source AND o.sensor_id <> a.sensor_id AND o.ts BETWEEN a.ts - 60000 AND a.ts + 60000
GROUP BY ALL
