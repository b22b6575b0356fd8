-- Display strings of readings, null fields written as null.
SELECT seq, 'WaterSensor{id=''' || coalesce(sensor_id, 'null') || ''', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
            || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS text
FROM readings
