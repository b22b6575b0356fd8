-- Key and level total so far for every reading.
SELECT seq, sensor_id,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
