WITH source AS $staged, stored AS (
    SELECT 'daily' AS table_name, site_id, GDD, precipitation FROM $features
    UNION ALL
    SELECT 'monthly', site_id, sum(GDD), sum(precipitation) FROM $features GROUP BY site_id, year, month
    UNION ALL
    SELECT 'seasonal', site_id, GDD, precipitation FROM $seasons
)
SELECT table_name, count(site_id) AS row_count, count(DISTINCT site_id) AS sites,
       sum(GDD) AS GDD, sum(precipitation) AS precipitation
FROM (VALUES ('daily'), ('monthly'), ('seasonal')) published (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
