-- Distinct per-sensor deadlines ts + 10 s at or before the final watermark (max ts - 3 s - 1 ms).
SELECT DISTINCT sensor_id, ts + 10000 AS deadline
FROM readings, (SELECT max(ts) AS m FROM readings) x
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND ts + 10000 <= m - 3000 - 1
