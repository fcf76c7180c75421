WITH totals AS (
    SELECT site_id, date, CAST(year(date) AS INTEGER) AS year, total_mm,
           sum(total_mm) OVER (site RANGE BETWEEN CURRENT ROW AND INTERVAL 2 DAYS FOLLOWING) AS three_day_mm,
           count(*) FILTER (total_mm < 1)
               OVER (site RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING) = 7 AS starts_dry_week
    FROM $days
    WHERE total_mm IS NOT NULL
    WINDOW site AS (PARTITION BY site_id ORDER BY date)
), judged AS (
    SELECT site_id, year, date, total_mm >= 1 AND round(three_day_mm, 6) >= 20 AS candidate,
           EXISTS (SELECT 1
                   FROM totals later
                   WHERE later.site_id = totals.site_id AND later.starts_dry_week
                     AND later.date > totals.date AND later.date + 6 <= totals.date + 30) AS fails
    FROM totals
    WHERE month(date) BETWEEN 6 AND 11
), dated AS (
    SELECT *, min(date) FILTER (candidate AND NOT fails) OVER (PARTITION BY site_id, year) AS onset_date FROM judged
)
SELECT site_id, year, onset_date,
       count(*) FILTER (candidate AND fails AND (onset_date IS NULL OR date < onset_date)) AS false_starts
FROM dated
GROUP BY ALL
