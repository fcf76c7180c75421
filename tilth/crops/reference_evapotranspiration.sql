WITH astronomy AS (
    SELECT site_id, date, high, low, rain_mm, radians(latitude) AS l, 2 * pi() * dayofyear(date) / 365 AS orbit,
           0.409 * sin(orbit - 1.39) AS d, acos(greatest(-1, least(1, -tan(l) * tan(d)))) AS w
    FROM $days JOIN sites USING (site_id)
    WHERE latitude IS NOT NULL AND high IS NOT NULL
)
SELECT site_id, date,
       37.586 * (1 + 0.033 * cos(orbit)) * (w * sin(l) * sin(d) + cos(l) * cos(d) * sin(w)) AS extraterrestrial_mj,
       greatest(0.0023 * 0.408 * extraterrestrial_mj * ((high + low) / 2 + 17.8) * sqrt(high - low), 0) AS et0_mm,
       et0_mm - rain_mm AS deficit_mm
FROM astronomy
