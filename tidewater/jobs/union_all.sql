-- Readings and parsed messages merged, tagged by origin.
WITH p AS (
  SELECT *, try(decode(value)) AS txt FROM sensor_messages),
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
SELECT 'readings' AS origin, sensor_id, ts, vc FROM readings
UNION ALL
SELECT 'messages', fs[1], CAST(fs[2] AS BIGINT), CAST(fs[3] AS INTEGER) FROM q WHERE error IS NULL
