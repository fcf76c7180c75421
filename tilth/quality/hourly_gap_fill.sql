WITH anchors AS (
    SELECT site_id, time, temperature_2m AS value, lead(time) OVER site AS next_time,
           lead(temperature_2m) OVER site AS next_value
    FROM $readings
    WHERE temperature_2m IS NOT NULL
    WINDOW site AS (PARTITION BY site_id ORDER BY time)
), holes AS (
    SELECT *, unnest(range(date_trunc('hour', time) + INTERVAL 1 HOUR, next_time, INTERVAL 1 HOUR)) AS hour
    FROM anchors
    WHERE next_time <= time + INTERVAL 7 HOUR
)
SELECT site_id, time, value AS temperature_2m, false AS filled FROM anchors
UNION ALL
SELECT site_id, hour, value + (next_value - value) * epoch(hour - time) / epoch(next_time - time), true FROM holes
