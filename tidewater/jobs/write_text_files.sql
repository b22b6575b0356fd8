-- One id,ts,vc line per reading, an empty field for a null.
SELECT coalesce(sensor_id, '') || ',' || coalesce(CAST(ts AS VARCHAR), '') || ',' || coalesce(CAST(vc AS VARCHAR), '') AS line
FROM readings
