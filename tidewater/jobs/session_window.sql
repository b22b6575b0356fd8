-- Per sensor event-time sessions: a new session starts after more than 10 s without a reading.
WITH r AS (SELECT seq, sensor_id, ts, vc FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT *, max(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM r),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ts > p + 10000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM m)
SELECT sensor_id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 10000) * 1000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY sensor_id, sid
