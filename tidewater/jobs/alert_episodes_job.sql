-- Unbroken runs of a sensor's readings above the global threshold in force (100000 before any).
WITH c AS (SELECT set_at, arg_max(threshold, change_id) AS threshold
           FROM thresholds WHERE sensor_id IS NULL AND threshold IS NOT NULL GROUP BY set_at),
h AS (SELECT r.*, r.vc > coalesce(c.threshold, 100000) AS high
      FROM (SELECT * FROM readings WHERE vc IS NOT NULL AND sensor_id IS NOT NULL) r ASOF LEFT JOIN c ON r.arrival_time >= c.set_at),
g AS (SELECT *, lead(arrival_time) OVER w AS next_at, row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, high ORDER BY seq) AS run
      FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, min(seq) AS first_seq, arg_min(arrival_time, seq) AS started_at,
       (max(struct_pack(s := seq, t := next_at))).t AS ended_at, count(*) AS n, max(vc) AS vc_max
FROM g WHERE high GROUP BY sensor_id, run
