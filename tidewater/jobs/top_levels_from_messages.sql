-- Level ranking per sliding window over parsed, committed messages of the main topic.
WITH p AS (
  SELECT *, try(decode(value)) AS txt FROM sensor_messages WHERE topic = 'sensor-readings' AND (txn IS NULL OR txn <> 'aborted')),
f AS (SELECT *, string_split(txt, ',') AS fs FROM p),
q AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN txt IS NULL THEN 'decode'
         WHEN len(fs) < 3 THEN 'fields'
         WHEN fs[1] = '' THEN 'empty_id'
         WHEN NOT regexp_full_match(fs[2], '[+-]?[0-9]+') OR try_cast(fs[2] AS BIGINT) IS NULL THEN 'ts'
         WHEN NOT regexp_full_match(fs[3], '[+-]?[0-9]+') OR try_cast(fs[3] AS INTEGER) IS NULL THEN 'vc'
    END AS error
  FROM f)
,
r AS (SELECT CAST(fs[3] AS INTEGER) AS vc, CAST(floor(CAST(fs[2] AS BIGINT) / 5000.0) AS BIGINT) * 5000 - i * 5000 AS s
      FROM q, range(2) t(i) WHERE error IS NULL),
c AS (SELECT s, vc, count(*) AS count FROM r GROUP BY s, vc),
k AS (SELECT s + 10000 AS window_end, CAST(row_number() OVER (PARTITION BY s ORDER BY count DESC, vc) AS INT) AS rank,
             vc, count FROM c)
SELECT * FROM k WHERE rank <= 2
