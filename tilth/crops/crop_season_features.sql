SELECT site_id, crop_id,
       CAST(CASE WHEN month(date) < season_start_month THEN year(date) - 1 ELSE year(date) END AS INTEGER)
           AS season_year,
       count(*) AS days, sum(greatest((high + low) / 2 - base_temperature, 0)) FILTER (high IS NOT NULL) AS GDD,
       count(*) FILTER (round(temperature, 6) > heat_threshold) AS heat_stress_days,
       sum(rain_mm) AS precipitation_mm, sum(sunshine) AS sunshine_duration
FROM $days
JOIN crops ON CASE WHEN season_start_month <= season_end_month
                   THEN month(date) BETWEEN season_start_month AND season_end_month
                   ELSE month(date) >= season_start_month OR month(date) <= season_end_month END
GROUP BY ALL
