-- For each reading above 100, the mean and maximum of the sensor's last 5 readings.
WITH r AS (
  SELECT seq, sensor_id, vc, count(*) OVER w AS n_rows, avg(vc) OVER w AS vc_avg, max(vc) OVER w AS vc_max
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT seq, sensor_id, CAST(n_rows AS INT) AS n_rows, vc_avg, vc_max FROM r WHERE vc > 100
