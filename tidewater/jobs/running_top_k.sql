-- Each sensor's 3 highest levels so far after every reading, descending, duplicates kept.
SELECT seq, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top
FROM readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
