WITH counted AS (
    SELECT site_id, date, count(DISTINCT hourly_load) AS hourly_loads, count(DISTINCT daily_load) AS daily_loads,
           count(DISTINCT t) AS hourly_times
    FROM (SELECT site_id, date, t, ingested_at AS hourly_load FROM $staged WHERE t IS NOT NULL
          UNION ALL BY NAME
          SELECT site_id, date, ingested_at AS daily_load FROM $staged_days)
    GROUP BY site_id, date
)
SELECT site_id, date,
       CASE WHEN hourly_loads = 0 THEN 'no_hourly' WHEN daily_loads = 0 THEN 'no_daily'
            ELSE 'unequal_loads' END AS problem,
       hourly_loads, daily_loads, hourly_times
FROM counted
WHERE hourly_loads <> daily_loads
