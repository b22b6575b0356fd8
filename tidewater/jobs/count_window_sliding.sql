-- Every 2nd reading of a sensor emits its last 3 readings.
WITH r AS (
  SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS r
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
w AS (
  SELECT sensor_id, seq AS end_seq, r,
         list(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vcs,
         CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM r)
SELECT sensor_id, end_seq, CAST(len(vcs) AS INT) AS n, vcs, vc_sum FROM w WHERE r % 2 = 0
