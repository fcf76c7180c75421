WITH RECURSIVE fields AS MATERIALIZED (
    SELECT planting_id, site_id, sown_on, harvested_on, area_ha, harvested_on - sown_on + 1 AS period_days,
           coalesce(water_coefficient, 1) AS coefficient, coalesce(water_capacity_mm, 150) / 2 AS allowed
    FROM plantings LEFT JOIN site_soils USING (site_id) LEFT JOIN crop_water USING (crop_id)
    WHERE sown_on <= harvested_on AND area_ha > 0
), weather AS MATERIALIZED (
    SELECT planting_id, row_number() OVER (PARTITION BY planting_id ORDER BY date) AS step, allowed, radiation,
           coefficient * greatest(0.0135 * (temperature + 17.8) * 0.0036 * radiation / 2.45, 0)
               - greatest(rain_mm, 0) AS shortfall
    FROM fields JOIN $completed_days USING (site_id)
    WHERE date BETWEEN sown_on AND harvested_on AND temperature + rain_mm + radiation IS NOT NULL
), soil (planting_id, step, deficit, pumped_mm, radiation) AS (
    SELECT planting_id, 0::BIGINT, 0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM fields
    UNION ALL
    SELECT today.planting_id, today.step, least(greatest(deficit + shortfall, 0), allowed),
           greatest(deficit + shortfall - allowed, 0), today.radiation
    FROM soil JOIN weather today ON today.planting_id = soil.planting_id AND today.step = soil.step + 1
)
SELECT planting_id, period_days, max(step) AS observed_days, observed_days / period_days AS coverage,
       10 * area_ha * sum(pumped_mm) AS water_m3, water_m3 / nullif(coverage, 0) AS season_water_m3,
       10 * area_ha * 9.81 / 3600 * 20 / 0.4
           * max(pumped_mm * CASE WHEN radiation > 0 THEN 1000 / radiation ELSE 0 END) AS array_kw
FROM soil JOIN fields USING (planting_id)
GROUP BY planting_id, period_days, area_ha
