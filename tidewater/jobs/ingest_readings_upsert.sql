-- The readings table keyed by (sensor_id, ts) that the upsert converges to: latest delivery wins.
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
a AS (SELECT fs[1] AS sensor_id, CAST(fs[2] AS BIGINT) AS ts, CAST(fs[3] AS INTEGER) AS vc, timestamp, partition, "offset"
      FROM q WHERE error IS NULL)
SELECT sensor_id, ts, arg_max(vc, (timestamp, partition, "offset")) AS vc, make_timestamp(ts * 1000) AS event_time,
       arg_max(partition, (timestamp, partition, "offset")) AS partition,
       arg_max("offset", (timestamp, partition, "offset")) AS "offset"
FROM a GROUP BY sensor_id, ts
