WITH former AS (
    SELECT site_id, date, bool_or(ingested_at::DATE BETWEEN '2025-06-01' AND '2025-06-21') AS withdrawn
    FROM $readings
    GROUP BY ALL
), remaining AS (
    SELECT * FROM $staged
    WHERE t IS NOT NULL AND ingested_at::DATE NOT BETWEEN '2025-06-01' AND '2025-06-21'
    QUALIFY row_number() OVER (PARTITION BY site_id, t ORDER BY ingested_at DESC) = 1
), days AS (
    SELECT site_id, date, count(*) AS readings, (max(temperature_2m) + min(temperature_2m)) / 2 - 10 AS warmth,
           sum(precipitation) / 10 AS cm, min(cm) OVER site AS driest, max(cm) OVER site AS wettest
    FROM remaining
    GROUP BY site_id, date
    WINDOW site AS (PARTITION BY site_id)
)
SELECT site_id, date, CASE WHEN readings IS NULL THEN 'removed' WHEN withdrawn THEN 'restated' ELSE 'kept' END AS outcome,
       coalesce(readings, 0) AS hours, CASE WHEN warmth < 0 THEN 0 ELSE warmth END AS GDD, cm AS precipitation,
       (cm - driest) / CASE WHEN round(wettest, 6) = round(driest, 6) THEN 1 ELSE wettest - driest END AS drought_index
FROM former LEFT JOIN days USING (site_id, date)
