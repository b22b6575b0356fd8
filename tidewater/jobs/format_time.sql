-- Event and arrival times as UTC text at millisecond and second precision.
SELECT seq, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') AS event_ms,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') AS event_s,
       strftime(make_timestamp(epoch_us(arrival_time)), '%Y-%m-%d %H:%M:%S.%g') AS arrival_ms
FROM readings
