-- Jump alerts against the latest earlier level below 30, expiring 10 s of arrival time later.
WITH r AS (
  SELECT seq, sensor_id, vc, epoch_us(arrival_time) AS arr
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
b AS (
  SELECT *, max(CASE WHEN vc < 30 THEN {'s': seq, 'arr': arr, 'v': vc} END)
              OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base
  FROM r),
c AS (
  SELECT seq, sensor_id, vc,
         CASE WHEN base IS NULL OR arr - base.arr >= 10000000 THEN 0 ELSE base.v END AS baseline
  FROM b)
SELECT seq, sensor_id, vc, baseline FROM c WHERE abs(vc - baseline) > 10
