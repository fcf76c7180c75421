SELECT *
FROM hourly_data
WHERE strftime(try_strptime(time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = time
QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY ingested_at DESC) = 1
