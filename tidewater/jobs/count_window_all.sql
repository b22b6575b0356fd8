-- Disjoint groups of 5 consecutive readings over the whole stream, complete groups only.
WITH r AS (SELECT seq, sensor_id, vc, row_number() OVER (ORDER BY seq) AS r FROM readings WHERE vc IS NOT NULL)
SELECT CAST((r - 1) // 5 AS BIGINT) AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(DISTINCT sensor_id) AS sensors
FROM r GROUP BY group_no HAVING count(*) = 5
