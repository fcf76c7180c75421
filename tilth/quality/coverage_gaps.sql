WITH missing AS (
    SELECT site_id, unnest(range(make_timestamp(first_year, 1, 1, 0, 0, 0),
                                 make_timestamp(last_year + 1, 1, 1, 0, 0, 0), INTERVAL 1 HOUR)) AS hour
    FROM sites
    EXCEPT
    SELECT site_id, date_trunc('hour', t) FROM $staged
)
SELECT site_id, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS missing_hours
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY hour)) AS gap FROM missing)
GROUP BY site_id, gap
