WITH months AS (
    SELECT site_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           count(*) AS days, avg(temperature) AS temperature
    FROM $days
    WHERE temperature IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER all_years AS years, avg(temperature) OVER all_years AS normal, temperature - normal AS anomaly,
       CASE WHEN round(stddev_samp(temperature) OVER all_years, 6) <> 0
            THEN anomaly / stddev_samp(temperature) OVER all_years END AS z_score
FROM months
WINDOW all_years AS (PARTITION BY site_id, month)
