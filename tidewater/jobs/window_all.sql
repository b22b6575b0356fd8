-- Count, sum and distinct sensors of all readings per 10 s tumbling event-time window.
WITH r AS (SELECT sensor_id, vc, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS s FROM readings
           WHERE ts IS NOT NULL AND vc IS NOT NULL)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, count(DISTINCT sensor_id) AS sensors
FROM r GROUP BY s
