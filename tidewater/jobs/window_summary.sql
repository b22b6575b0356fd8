-- Per sensor 10 s window: count, sum, range, mean and a text report with UTC bounds.
WITH r AS (SELECT sensor_id, vc, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS s FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
a AS (SELECT sensor_id, s, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min,
             max(vc) AS vc_max, avg(vc) AS vc_avg FROM r GROUP BY sensor_id, s)
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       n, vc_sum, vc_min, vc_max, vc_avg,
       'sensor ' || sensor_id || ' window [' || strftime(make_timestamp(s * 1000), '%Y-%m-%d %H:%M:%S.%g')
       || ', ' || strftime(make_timestamp((s + 10000) * 1000), '%Y-%m-%d %H:%M:%S.%g') || ') sum ' || vc_sum AS report
FROM a
