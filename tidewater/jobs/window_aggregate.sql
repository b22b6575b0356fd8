-- Per sensor 10 s window sum rendered as a labelled string.
WITH r AS (SELECT sensor_id, vc, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS s FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       'sum of levels: ' || CAST(sum(vc) AS BIGINT) AS result
FROM r GROUP BY sensor_id, s
