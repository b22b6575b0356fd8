-- Each reading's shard: the sensor id's string hash modulo 2, non-negative.
WITH u AS (
  SELECT *, CASE WHEN sensor_id = '' THEN 0::BIGINT
                 ELSE list_reduce(flatten(list_transform(string_split(sensor_id, ''), lambda c: CASE WHEN unicode(c) > 65535
      THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] ELSE [unicode(c)] END)), lambda h, x: (h * 31 + x) % 4294967296, 0::BIGINT) END AS h32
  FROM readings),
hashed AS (SELECT *, CAST(CASE WHEN h32 >= 2147483648 THEN h32 - 4294967296 ELSE h32 END AS INTEGER) AS hash FROM u)
SELECT seq, sensor_id, CAST(((hash % 2) + 2) % 2 AS INTEGER) AS shard FROM hashed
