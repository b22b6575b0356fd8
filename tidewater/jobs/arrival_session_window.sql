-- Per sensor arrival-time sessions: a new session starts after more than 10 s of silence.
WITH r AS (SELECT seq, sensor_id, epoch_us(arrival_time) AS t, vc FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT *, max(t) OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM r),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR t > p + 10000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM m)
SELECT sensor_id, make_timestamp(min(t)) AS window_start, make_timestamp(max(t) + 10000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY sensor_id, sid
