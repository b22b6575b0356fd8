-- Running mean level and row count per sensor in seq order.
SELECT seq, sensor_id,
       count(*) OVER w AS n,
       CAST(sum(vc) OVER w AS DOUBLE) / count(*) OVER w AS vc_avg
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
