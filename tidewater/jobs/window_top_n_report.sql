-- The sliding-window level ranking as one text report per window.
WITH r AS (SELECT vc, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS s
           FROM readings, range(2) t(i) WHERE ts IS NOT NULL AND vc IS NOT NULL),
c AS (SELECT s, vc, count(*) AS count FROM r GROUP BY s, vc),
k AS (SELECT s + 10000 AS window_end, row_number() OVER (PARTITION BY s ORDER BY count DESC, vc) AS rank, vc, count FROM c)
SELECT window_end,
       'window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
       string_agg('No.' || rank || ' vc=' || vc || ' count=' || count, chr(10) ORDER BY rank) AS report
FROM k WHERE rank <= 2 GROUP BY window_end
