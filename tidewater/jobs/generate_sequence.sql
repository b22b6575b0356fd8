-- One labelled row per index below the readings row count.
SELECT i AS "index", 'row-' || i AS value FROM range((SELECT count(*) FROM readings)) t(i)
