WITH totals AS (
    SELECT site_id, date, total_mm,
           CASE WHEN count(*) OVER five_days = 5 THEN sum(total_mm) OVER five_days END AS five_day_mm
    FROM $days
    WHERE total_mm IS NOT NULL
    WINDOW five_days AS (PARTITION BY site_id ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING)
), thresholds AS (
    SELECT site_id, list(total_mm ORDER BY total_mm)[(95 * count(*) + 99) // 100] AS threshold_mm
    FROM totals
    WHERE total_mm >= 1
    GROUP BY site_id
)
SELECT site_id, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (total_mm >= 1) AS wet_days,
       max(total_mm) AS max_1day_mm, max(five_day_mm) AS max_5day_mm, threshold_mm,
       coalesce(sum(total_mm) FILTER (total_mm > threshold_mm), 0) AS very_wet_mm
FROM totals LEFT JOIN thresholds USING (site_id)
GROUP BY ALL
