WITH latest AS (
    SELECT response_id
    FROM $validated
    WHERE outcome = 'usable'
    QUALIFY row_number() OVER (PARTITION BY site_id, year ORDER BY fetched_at DESC, response_id DESC) = 1
), positions AS (
    SELECT site_id, year, 'hourly' AS section, response_id, time FROM $unpacked_hourly
    UNION ALL
    SELECT site_id, year, 'daily', response_id, time FROM $unpacked_daily
)
SELECT site_id, year, section, response_id, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM positions JOIN latest USING (response_id)
GROUP BY ALL
