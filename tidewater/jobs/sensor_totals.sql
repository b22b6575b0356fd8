-- Final per-sensor totals with the time of the first row by seq.
SELECT sensor_id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min,
       max(vc) AS vc_max, avg(vc) AS vc_avg, arg_min(ts, seq) AS first_ts
FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
GROUP BY sensor_id
