WITH weather AS MATERIALIZED (
    SELECT site_id, date, temperature, high, low, date - row_number() OVER (PARTITION BY site_id ORDER BY date)::INT AS stretch
    FROM $days
    WHERE temperature IS NOT NULL
), followed AS (
    SELECT sown.site_id, crop_id, sown.date AS sown_on, today.date - sown.date + 1 AS age,
           sum(greatest((today.high + today.low) / 2 - base_temperature, 0)) OVER trial AS gathered,
           CASE WHEN round(today.low, 6) < 0 THEN 'frost' WHEN round(today.temperature, 6) > heat_threshold THEN 'heat'
                WHEN round(gathered, 6) >= maturity_gdd THEN 'matured' WHEN age = 180 THEN 'unripe' END AS event
    FROM weather sown
    JOIN weather today ON (today.site_id, today.stretch) = (sown.site_id, sown.stretch) AND today.date - sown.date BETWEEN 0 AND 179
    CROSS JOIN crops
    WINDOW trial AS (PARTITION BY sown.site_id, crop_id, sown.date ORDER BY today.date)
), trials AS (
    SELECT site_id, crop_id, sown_on, min(age) FILTER (event IS NOT NULL) AS length,
           coalesce(arg_min(event, age) FILTER (event IS NOT NULL), 'unknown') AS outcome
    FROM followed
    GROUP BY ALL
)
SELECT site_id, crop_id, month(sown_on)::INTEGER AS month, count(*) AS trials,
       count(*) FILTER (outcome = 'matured') AS matured, count(*) FILTER (outcome = 'frost') AS frost,
       count(*) FILTER (outcome = 'heat') AS heat, count(*) FILTER (outcome = 'unripe') AS unripe,
       count(*) FILTER (outcome = 'unknown') AS unknown, avg(length) FILTER (outcome = 'matured') AS mean_days
FROM trials
GROUP BY ALL
