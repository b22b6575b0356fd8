-- Each silence of a gateway of more than 10 s: its last reading before, its return, and the readings since the silence before.
WITH r AS (SELECT source, seq, arrival_time, lead(arrival_time) OVER w AS back_at, row_number() OVER w AS r,
                  max(arrival_time) OVER () AS clock
           FROM readings WINDOW w AS (PARTITION BY source ORDER BY arrival_time, seq)),
o AS (SELECT * FROM r WHERE coalesce(back_at, clock) > arrival_time + INTERVAL 10 SECOND)
SELECT source, seq AS last_seq, arrival_time AS last_seen, back_at, r - coalesce(lag(r) OVER (PARTITION BY source ORDER BY r), 0) AS n FROM o
