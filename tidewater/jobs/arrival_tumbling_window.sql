-- Per sensor count and sum of levels in 10 s tumbling windows of arrival time.
WITH r AS (SELECT sensor_id, vc, CAST(floor(epoch_us(arrival_time) / 10000000.0) AS BIGINT) * 10000000 AS s
           FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY sensor_id, s
