WITH RECURSIVE forcing AS MATERIALIZED (
    SELECT site_id, date, rain_mm,
           greatest(0.0135 * (temperature + 17.8) * 0.0036 * (direct + diffuse) / 2.45, 0) AS demand_mm
    FROM $days
    WHERE temperature + rain_mm + direct + diffuse IS NOT NULL
), balance (site_id, date, demand_mm, used_mm, unlimited_mm) AS (
    SELECT site_id, date, demand_mm, demand_mm, 50 + rain_mm - demand_mm
    FROM forcing
    WHERE (site_id, date - 1) NOT IN (SELECT site_id, date FROM forcing)
    UNION ALL
    SELECT today.site_id, today.date, today.demand_mm,
           today.demand_mm * least(1, greatest(unlimited_mm, 0) / 50) AS used,
           least(greatest(unlimited_mm, 0), 100) + rain_mm - used
    FROM balance JOIN forcing today ON today.site_id = balance.site_id AND today.date = balance.date + 1
)
SELECT site_id, date, demand_mm, used_mm, least(greatest(unlimited_mm, 0), 100) AS water_mm,
       greatest(unlimited_mm - 100, 0) AS runoff_mm
FROM balance
