-- The 2 most frequent levels across all sensors per 10 s window sliding by 5 s.
WITH r AS (SELECT vc, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS s
           FROM readings, range(2) t(i) WHERE ts IS NOT NULL AND vc IS NOT NULL),
c AS (SELECT s, vc, count(*) AS count FROM r GROUP BY s, vc),
k AS (SELECT s + 10000 AS window_end, CAST(row_number() OVER (PARTITION BY s ORDER BY count DESC, vc) AS INT) AS rank,
             vc, count FROM c)
SELECT * FROM k WHERE rank <= 2
