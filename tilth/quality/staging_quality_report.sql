WITH versions AS (
    SELECT DISTINCT site_id, time,
           temperature_2m, relative_humidity_2m, dew_point_2m, precipitation_probability, precipitation, rain,
           pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m, soil_temperature_6cm,
           soil_temperature_18cm, soil_moisture_0_to_1cm, soil_moisture_3_to_9cm, is_day, sunshine_duration,
           direct_radiation, diffuse_radiation
    FROM hourly_data
), times AS (
    SELECT site_id, time, t, count(*) AS copies FROM $staged WHERE t IS NOT NULL GROUP BY ALL
), loads AS (
    SELECT site_id, count(*) AS staged_rows, count(DISTINCT ingested_at) AS loads,
           count(*) - count(t) AS invalid_time_rows
    FROM $staged
    GROUP BY site_id
)
SELECT site_id, staged_rows, loads, invalid_time_rows, count(t) AS distinct_times,
       count(*) FILTER (copies > 1) AS repeated_times,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_times, min(t) AS first_time, max(t) AS last_time
FROM loads
LEFT JOIN times USING (site_id)
LEFT JOIN (SELECT site_id, time, count(*) AS variants FROM versions GROUP BY ALL) USING (site_id, time)
GROUP BY ALL
