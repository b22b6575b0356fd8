-- Every message parsed as an id,ts,vc reading, or rejected with the first failed check.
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
SELECT topic, partition, "offset",
       CASE WHEN error IS NULL THEN fs[1] END AS sensor_id,
       CASE WHEN error IS NULL THEN CAST(fs[2] AS BIGINT) END AS ts,
       CASE WHEN error IS NULL THEN CAST(fs[3] AS INTEGER) END AS vc,
       error IS NULL AS ok, error
FROM q
