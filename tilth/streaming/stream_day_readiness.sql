WITH hourly AS (
    SELECT site_id, date, count(*) AS seen, max(first_seen) AS hours_at
    FROM (SELECT site_id, date, hour(t), min(ingested_at) AS first_seen FROM $staged WHERE t IS NOT NULL GROUP BY ALL)
    GROUP BY site_id, date
), daily AS (
    SELECT site_id, date, min(ingested_at) AS daily_at FROM $staged_days GROUP BY site_id, date
)
SELECT site_id, date, coalesce(seen, 0) AS hours, daily_at IS NOT NULL AS has_daily,
       CASE WHEN hours = 24 AND has_daily THEN greatest(hours_at, daily_at) END AS ready_at
FROM hourly FULL JOIN daily USING (site_id, date)
