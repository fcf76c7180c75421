SELECT planting_id, harvested_on - sown_on + 1 AS period_days, count(date) AS observed_days,
       sum(greatest((high + low) / 2 - base_temperature, 0)) FILTER (high IS NOT NULL) AS GDD,
       count(*) FILTER (round(temperature, 6) > heat_threshold) AS heat_stress_days,
       sum(rain_mm) AS precipitation_mm, sum(sunshine) AS sunshine_duration
FROM plantings
JOIN crops USING (crop_id)
LEFT JOIN $days weather ON weather.site_id = plantings.site_id AND date BETWEEN sown_on AND harvested_on
WHERE sown_on <= harvested_on
GROUP BY ALL
