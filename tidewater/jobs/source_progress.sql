-- Per gateway progress and idleness, and the watermark set by the slowest active gateway.
WITH p AS (SELECT source, count(*) AS n, max(ts) AS max_ts, max(arrival_time) AS last_arrival
           FROM readings WHERE ts IS NOT NULL GROUP BY source),
q AS (SELECT *, epoch_us(max(last_arrival) OVER ()) - epoch_us(last_arrival) > 10000000 AS idle FROM p)
SELECT source, n, max_ts, last_arrival, idle, max(max_ts) OVER () - max_ts AS lag_ms,
       min(CASE WHEN NOT idle THEN max_ts END) OVER () - 1 AS watermark
FROM q
