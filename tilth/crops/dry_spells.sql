WITH totals AS $days, spells AS (
    SELECT site_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days
    FROM (SELECT *, date - to_days(row_number() OVER (PARTITION BY site_id ORDER BY date)) AS spell
          FROM totals
          WHERE total_mm < 1 AND month(date) BETWEEN 6 AND 11)
    GROUP BY site_id, spell
    HAVING count(*) >= 5
)
SELECT spells.*,
       CASE WHEN strftime(end_date, '%m-%d') = '11-30' THEN 'season_end' WHEN total_mm IS NOT NULL THEN 'rain'
            ELSE 'no_data' END AS ended_by,
       CASE WHEN ended_by = 'rain' THEN total_mm END AS breaking_rain_mm
FROM spells LEFT JOIN totals ON totals.site_id = spells.site_id AND totals.date = spells.end_date + 1
