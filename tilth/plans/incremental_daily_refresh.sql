WITH first_build AS (
    WITH source AS (
        SELECT *
        FROM $staged
        WHERE t IS NOT NULL AND ingested_at < '2025-06-01'
        QUALIFY row_number() OVER (PARTITION BY site_id, t ORDER BY ingested_at DESC) = 1
    )
    SELECT site_id, date, drought_index AS previous_drought_index FROM $features
), rebuilt AS (
    WITH source AS $readings
    SELECT site_id, date, GDD, precipitation, drought_index FROM $features
), arrivals AS (
    SELECT site_id, date,
           CASE WHEN min(ingested_at) >= '2025-06-01' THEN 'new'
                WHEN max(ingested_at) < '2025-06-01' THEN 'kept'
                ELSE 'reloaded' END AS refresh
    FROM $staged
    GROUP BY site_id, date
)
SELECT * FROM rebuilt LEFT JOIN first_build USING (site_id, date) JOIN arrivals USING (site_id, date)
