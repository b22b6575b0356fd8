-- Readings kept, re-sent and rejected for each gateway and day of arrival, with exact delays.
WITH c AS (SELECT seq, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
                  ts, vc, arrival_time, source FROM readings),
k AS (SELECT * FROM c WHERE sensor_id <> '' AND ts IS NOT NULL AND vc <> -1
      QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, vc, source ORDER BY seq) = 1),
t AS (SELECT source, arrival_time::DATE AS day, count(*) AS n, count(*) FILTER (coalesce(sensor_id, '') = '' OR ts IS NULL OR coalesce(vc, -1) = -1) AS rejected
      FROM c GROUP BY ALL),
r AS (SELECT source, arrival_time::DATE AS day, epoch_us(arrival_time) // 1000 - ts AS delay,
             row_number() OVER (PARTITION BY source, arrival_time::DATE ORDER BY epoch_us(arrival_time) // 1000 - ts) AS place,
             count(*) OVER (PARTITION BY source, arrival_time::DATE) AS kept FROM k),
p AS (SELECT source, day, any_value(kept) AS kept, min(delay) FILTER (place * 100 >= kept * 50) AS delay_p50,
             min(delay) FILTER (place * 100 >= kept * 95) AS delay_p95 FROM r GROUP BY ALL)
SELECT source, day, n, coalesce(kept, 0) AS kept, n - coalesce(kept, 0) - rejected AS resent, rejected, delay_p50, delay_p95
FROM t LEFT JOIN p USING (source, day)
