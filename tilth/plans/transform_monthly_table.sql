WITH source AS (SELECT * REPLACE (0 AS site_id) FROM $staged)
SELECT year, month, sum(GDD) AS GDD, sum(precipitation) AS precipitation,
       sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) AS direct_radiation
FROM $features
GROUP BY year, month
