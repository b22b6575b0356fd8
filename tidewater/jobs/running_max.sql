-- Running maximum level per sensor in seq order, with the time of the sensor's first row.
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
