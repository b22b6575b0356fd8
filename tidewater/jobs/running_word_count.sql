-- Each word occurrence with the count of that word so far in (received_at, line_id, pos) order.
WITH l AS (
  SELECT line_id, received_at,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT line_id, received_at, unnest(ws) AS word, CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos FROM l)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS running_count FROM w
