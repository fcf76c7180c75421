WITH accumulated AS (
    SELECT site_id, date, gdd AS GDD, sum(gdd) OVER (PARTITION BY site_id, year(date) ORDER BY date) AS cumulative_gdd
    FROM $days
    WHERE month(date) BETWEEN 6 AND 11
)
SELECT this_year.*, last_year.cumulative_gdd AS previous_year_gdd
FROM accumulated this_year
LEFT JOIN accumulated last_year
       ON last_year.site_id = this_year.site_id AND last_year.date = this_year.date - INTERVAL 1 YEAR
