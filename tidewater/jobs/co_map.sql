-- Text lines and levels as text, each labelled by its side.
SELECT 'text' AS side, line AS value FROM text_lines
UNION ALL SELECT 'number', CAST(vc AS VARCHAR) FROM readings
