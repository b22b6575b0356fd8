-- Words of each line with their UTF-16 length; lines without words give nothing.
WITH l AS (
  SELECT line_id, CASE WHEN line IS NULL THEN []::VARCHAR[]
                       WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM text_lines),
w AS (SELECT line_id, unnest(ws) AS word, CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos FROM l)
SELECT line_id, pos, word, CAST(length(word) + len(list_filter(string_split(word, ''), lambda c: unicode(c) > 65535)) AS INT) AS length FROM w
