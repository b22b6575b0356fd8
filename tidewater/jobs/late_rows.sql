-- Readings whose 10 s window had closed (5 s allowed lateness) when they arrived.
WITH r AS (SELECT seq, sensor_id, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark,
                  CAST(floor(ts / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end
           FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, CASE WHEN watermark IS NULL OR window_end - 1 > watermark THEN 'on_time'
                     WHEN watermark < window_end - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status
      FROM r)
SELECT seq, sensor_id, ts, vc, watermark FROM l WHERE status = 'too_late'
