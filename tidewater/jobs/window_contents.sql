-- Per sensor 10 s window: bounds, row count and all rows ordered by seq.
WITH r AS (SELECT seq, sensor_id, ts, vc, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS s FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS n, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM r GROUP BY sensor_id, s
