SELECT table_name, site_id, count(*) AS row_count, count(*) - count(time) AS null_times,
       count(DISTINCT time) AS distinct_times, count(DISTINCT ingested_at) AS loads, sum(value) AS total
FROM (SELECT 'hourly_data' AS table_name, site_id, time, ingested_at, precipitation AS value FROM hourly_data
      UNION ALL
      SELECT 'daily_data', site_id, time, ingested_at, daylight_duration FROM daily_data)
GROUP BY table_name, site_id
