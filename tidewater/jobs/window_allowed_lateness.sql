-- Per sensor 10 s window sums: on-time firing 0, then one cumulative firing per accepted late row.
WITH r AS (SELECT seq, sensor_id, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark,
                  CAST(floor(ts / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end
           FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, CASE WHEN watermark IS NULL OR window_end - 1 > watermark THEN 'on_time'
                     WHEN watermark < window_end - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status
      FROM r)
, k AS (SELECT * FROM l WHERE sensor_id IS NOT NULL AND vc IS NOT NULL AND status <> 'too_late'),
b AS (SELECT sensor_id, window_end, count(*) AS n0, sum(vc) AS s0 FROM k WHERE status = 'on_time' GROUP BY ALL),
f AS (SELECT k.sensor_id, k.window_end,
             row_number() OVER (PARTITION BY k.sensor_id, k.window_end ORDER BY seq) AS firing,
             count(*) OVER (PARTITION BY k.sensor_id, k.window_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ln,
             sum(vc) OVER (PARTITION BY k.sensor_id, k.window_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls
      FROM k WHERE status = 'late_accepted')
SELECT sensor_id, make_timestamp((window_end - 10000) * 1000) AS window_start, 0 AS firing, n0 AS n, CAST(s0 AS BIGINT) AS vc_sum FROM b
UNION ALL
SELECT f.sensor_id, make_timestamp((f.window_end - 10000) * 1000), CAST(firing AS INT), coalesce(n0, 0) + ln,
       CAST(coalesce(s0, 0) + ls AS BIGINT)
FROM f LEFT JOIN b ON f.sensor_id = b.sensor_id AND f.window_end = b.window_end
