-- The reduce form: each reading carries its sensor's running level sum and first ts.
SELECT seq, sensor_id, first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc
FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
