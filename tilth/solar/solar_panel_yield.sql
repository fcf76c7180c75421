SELECT site_id, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, count(*) AS hours,
       sum(light / 1000) AS irradiation_kwh,
       sum(greatest(light / 1000 * (1 - 0.004 * (temperature_2m + 0.03125 * light - 25)), 0)) AS energy_kwh,
       energy_kwh / hours AS capacity_factor, energy_kwh / nullif(irradiation_kwh, 0) AS performance_ratio
FROM (SELECT *, greatest(direct_radiation + diffuse_radiation, 0) AS light
      FROM $readings
      WHERE direct_radiation + diffuse_radiation + temperature_2m IS NOT NULL)
GROUP BY site_id, year(time), month(time)
