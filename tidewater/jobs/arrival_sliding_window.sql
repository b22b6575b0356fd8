-- Per sensor count and sum of levels in 10 s arrival-time windows sliding by 2 s.
WITH r AS (SELECT sensor_id, vc, CAST(floor(epoch_us(arrival_time) / 2000000.0) AS BIGINT) * 2000000 - i * 2000000 AS s
           FROM readings, range(5) t(i) WHERE sensor_id IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY sensor_id, s
