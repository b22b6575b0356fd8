-- Every reading exactly once, columns unchanged.
SELECT seq, sensor_id, ts, vc, arrival_time, source FROM readings
