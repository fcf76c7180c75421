SELECT CASE grouping(district_id, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'district'
            ELSE 'all' END AS level,
       district_id, year, month, count(DISTINCT site_id) AS sites, count(*) AS site_days,
       count(*) FILTER (round(temperature, 6) > 35) AS heat_stress_days,
       avg(gdd) AS mean_gdd, avg(rain_mm) AS mean_precipitation_mm
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM $days)
LEFT JOIN sites USING (site_id)
GROUP BY ROLLUP (district_id, year, month)
HAVING count(*) > 0
