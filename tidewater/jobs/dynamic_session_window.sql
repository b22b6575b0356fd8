-- Per sensor arrival-time sessions where each reading covers vc seconds after its arrival.
WITH r AS (SELECT seq, sensor_id, epoch_us(arrival_time) AS t, epoch_us(arrival_time) + CAST(vc AS BIGINT) * 1000000 AS e, vc
           FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL AND vc > 0),
m AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM r),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR t > p THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM m)
SELECT sensor_id, make_timestamp(min(t)) AS window_start, make_timestamp(max(e)) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY sensor_id, sid
