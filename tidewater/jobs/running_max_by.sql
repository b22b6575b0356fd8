-- The reading with the highest level so far per sensor; the smallest seq wins ties.
WITH r AS (
  SELECT seq, sensor_id, ts, vc,
         max({'v': vc, 'neg_seq': -seq, 't': ts}) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
SELECT seq, sensor_id, -best.neg_seq AS max_seq, best.t AS max_ts, best.v AS max_vc FROM r
