-- Per name, the weight-averaged score over rows with both score and weight; null when weights sum to 0.
SELECT name, count(*) FILTER (both_known) AS n,
       CASE WHEN sum(weight) FILTER (both_known) <> 0
            THEN CAST(sum(score * weight) FILTER (both_known) AS DOUBLE) / sum(weight) FILTER (both_known) END AS wavg
FROM (SELECT name, CAST(score AS BIGINT) AS score, CAST(weight AS BIGINT) AS weight,
             score IS NOT NULL AND weight IS NOT NULL AS both_known FROM scores)
WHERE name IS NOT NULL GROUP BY name
