-- Per sensor and 10 s window: accepted readings, their sum, and how many of them were late.
WITH r AS (SELECT seq, sensor_id, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark,
                  CAST(floor(ts / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end
           FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, CASE WHEN watermark IS NULL OR window_end - 1 > watermark THEN 'on_time'
                     WHEN watermark < window_end - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status
      FROM r)
SELECT sensor_id, make_timestamp((window_end - 10000) * 1000) AS window_start, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum,
       count(*) FILTER (status = 'late_accepted') AS late_n
FROM l WHERE status <> 'too_late' AND sensor_id IS NOT NULL AND vc IS NOT NULL GROUP BY ALL
