-- The three most frequent non-empty words per hour of arrival.
WITH l AS (
  SELECT line_id, received_at,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT line_id, received_at, unnest(ws) AS word, CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos FROM l),
c AS (SELECT CAST(floor(epoch_us(received_at) / 3600000000.0) AS BIGINT) * 3600000000 AS s, word, count(*) AS count
      FROM w WHERE word <> '' GROUP BY ALL),
k AS (SELECT make_timestamp(s) AS window_start, CAST(row_number() OVER (PARTITION BY s ORDER BY count DESC, word) AS INT) AS rank,
             word, count FROM c)
SELECT * FROM k WHERE rank <= 3
