-- Per sensor count and sum of levels in 10 s event-time windows sliding by 5 s.
WITH r AS (SELECT sensor_id, vc, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS s
           FROM readings, range(2) t(i)
           WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY sensor_id, s
