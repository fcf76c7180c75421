SELECT site_id, date, total_mm,
       sum(total_mm) OVER (site RANGE INTERVAL 6 DAYS PRECEDING) AS mm_7,
       sum(total_mm) OVER (site RANGE INTERVAL 29 DAYS PRECEDING) AS mm_30,
       sum(total_mm) OVER (site RANGE INTERVAL 89 DAYS PRECEDING) AS mm_90,
       count(total_mm) OVER (site RANGE INTERVAL 29 DAYS PRECEDING) AS days_30,
       CAST(date - max(date) FILTER (total_mm >= 1) OVER site AS INTEGER) AS days_since_wet
FROM $days
WINDOW site AS (PARTITION BY site_id ORDER BY date)
