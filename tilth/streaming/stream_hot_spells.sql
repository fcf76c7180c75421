WITH hot AS (
    SELECT site_id, t, max(temperature_2m) AS peak, lag(t) OVER (PARTITION BY site_id ORDER BY t) AS previous
    FROM $staged
    WHERE t IS NOT NULL AND temperature_2m > 35 AND temperature_2m_unit = '°C'
    GROUP BY site_id, t
)
SELECT site_id, min(t) AS start_time, max(t) AS end_time, count(*) AS hours, max(peak) AS peak_temperature
FROM (SELECT *, count(*) FILTER (t > previous + INTERVAL 1 HOUR) OVER (PARTITION BY site_id ORDER BY t) AS spell
      FROM hot)
GROUP BY site_id, spell
HAVING count(*) >= 3
