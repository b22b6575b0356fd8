-- Per sensor and UTC day of event time: count, range, mean, sample deviation, first and last time.
SELECT sensor_id, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS n, min(vc) AS vc_min, max(vc) AS vc_max,
       avg(vc) AS vc_avg, stddev_samp(vc) AS vc_stddev, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
GROUP BY sensor_id, day
