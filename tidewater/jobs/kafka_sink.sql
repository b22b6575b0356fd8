-- One message per non-null line to the text-lines topic.
SELECT 'text-lines' AS topic, line AS value FROM text_lines WHERE line IS NOT NULL
