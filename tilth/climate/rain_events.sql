WITH wet AS (
    SELECT site_id, time, precipitation, lag(time) OVER (PARTITION BY site_id ORDER BY time) AS previous
    FROM $readings
    WHERE precipitation > 0
), numbered AS (
    SELECT *, count(*) FILTER (time > previous + INTERVAL 6 HOUR) OVER (PARTITION BY site_id ORDER BY time) AS event
    FROM wet
)
SELECT site_id, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_hours, sum(precipitation) AS total_mm,
       max(precipitation) AS peak_mm, first(time ORDER BY precipitation DESC, time) AS peak_time,
       date_sub('hour', first(previous ORDER BY time), min(time)) AS pause_hours
FROM numbered
GROUP BY site_id, event
