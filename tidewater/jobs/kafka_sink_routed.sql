-- One message per reading whose sensor id is a legal topic name, valued id,ts,vc.
SELECT sensor_id AS topic,
       sensor_id || ',' || coalesce(CAST(ts AS VARCHAR), '') || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value
FROM readings WHERE regexp_full_match(sensor_id, '[A-Za-z0-9._-]{1,249}')
