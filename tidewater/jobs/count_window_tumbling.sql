-- Disjoint groups of 5 consecutive readings per sensor, complete groups only.
WITH r AS (
  SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS r
  FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL)
SELECT sensor_id, CAST((r - 1) // 5 AS BIGINT) AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max
FROM r GROUP BY sensor_id, group_no HAVING count(*) = 5
