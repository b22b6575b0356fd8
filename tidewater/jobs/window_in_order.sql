-- Per sensor 10 s tumbling counts of the readings kept by an in-order watermark.
WITH r AS (SELECT seq, sensor_id, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark,
                  CAST(floor(ts / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end
           FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, CASE WHEN watermark IS NULL OR window_end - 1 > watermark THEN 'on_time'
                     WHEN watermark < window_end - 1 + 0 THEN 'late_accepted' ELSE 'too_late' END AS status
      FROM r)
SELECT sensor_id, make_timestamp((window_end - 10000) * 1000) AS window_start, make_timestamp(window_end * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM l WHERE status = 'on_time' AND sensor_id IS NOT NULL AND vc IS NOT NULL GROUP BY sensor_id, l.window_end
