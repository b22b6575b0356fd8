-- The two largest positive scores with their ranks.
SELECT score AS value, CAST(row_number() OVER (ORDER BY score DESC) AS INT) AS rank
FROM scores WHERE score > 0 ORDER BY score DESC LIMIT 2
