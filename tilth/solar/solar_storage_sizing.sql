WITH RECURSIVE supply AS MATERIALIZED (
    SELECT site_id, date, energy, radiation_hours, 0.8 * avg(energy) OVER (PARTITION BY site_id) AS load_kwh,
           row_number() OVER in_order AS step, date - lag(date) OVER in_order AS elapsed,
           coalesce(elapsed <= 8, false) AS continues
    FROM (SELECT *, greatest(radiation / 1000, 0) AS energy FROM $completed_days WHERE radiation IS NOT NULL)
    WINDOW in_order AS (PARTITION BY site_id ORDER BY date)
), battery (site_id, step, drawn) AS (
    SELECT site_id, step, greatest(load_kwh - energy, 0) FROM supply WHERE NOT continues
    UNION ALL
    SELECT today.site_id, today.step, greatest(drawn + load_kwh - energy, 0)
    FROM battery JOIN supply today ON today.site_id = battery.site_id AND today.step = battery.step + 1 AND continues
)
SELECT site_id, count(*) AS days,
       sum(radiation_hours) / sum(24 * CASE WHEN continues THEN elapsed ELSE 1 END) AS coverage,
       load_kwh, max(drawn) AS storage_kwh,
       first(date ORDER BY round(drawn, 6) DESC, date) FILTER (round(drawn, 6) > 0) AS emptiest_on,
       storage_kwh / nullif(load_kwh, 0) AS autonomy_days
FROM battery JOIN supply USING (site_id, step)
GROUP BY site_id, load_kwh
