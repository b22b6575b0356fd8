-- Final count of each word over all lines (split on single spaces, trailing empty pieces dropped).
WITH l AS (
  SELECT line_id, received_at,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT line_id, received_at, unnest(ws) AS word, CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word
