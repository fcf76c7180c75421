SELECT site_id, CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour, count(*) AS readings,
       avg(direct_radiation) AS mean_direct, avg(diffuse_radiation) AS mean_diffuse,
       median(direct_radiation + diffuse_radiation) AS median_radiation,
       max(direct_radiation + diffuse_radiation) AS max_radiation
FROM $readings
WHERE direct_radiation + diffuse_radiation IS NOT NULL
GROUP BY ALL
