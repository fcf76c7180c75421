WITH lit AS (
    SELECT site_id, ingested_at, date, direct_radiation + diffuse_radiation AS light,
           2 * pi() * (dayofyear(date) - 81) / 364 AS orbit,
           60 * hour(t) + minute(t) - utc_offset_seconds / 60 + 4 * longitude - 720
               + 9.87 * sin(2 * orbit) - 7.53 * cos(orbit) - 1.5 * sin(orbit) AS minutes_after_noon,
           list(hour(t)) OVER load_day AS hours, list(hour(t)) FILTER (light = 0) OVER load_day AS dark
    FROM (SELECT DISTINCT * FROM $staged) JOIN sites USING (site_id)
    WHERE t IS NOT NULL AND longitude IS NOT NULL AND light >= 0
    WINDOW load_day AS (PARTITION BY site_id, ingested_at, date)
    QUALIFY max(light) OVER load_day > 0
)
SELECT site_id, ingested_at, count(DISTINCT date) AS days,
       4 * degrees(atan2(sum(light * sin(radians(minutes_after_noon / 4))),
                         sum(light * cos(radians(minutes_after_noon / 4))))) AS lag_minutes,
       abs(lag_minutes) > 45 AS suspect
FROM lit
WHERE len([h FOR h IN range(24) IF h IN hours OR list_has_all(dark, [(h + 1) % 24, (h + 23) % 24])]) = 24
GROUP BY site_id, ingested_at
