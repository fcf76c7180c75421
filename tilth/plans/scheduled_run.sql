WITH source AS (
    SELECT * FROM $staged
    UNION ALL BY NAME
    SELECT *, CAST(try_strptime(time, '%Y-%m-%dT%H:%M') AS DATE) AS date
    FROM $unpacked_hourly
    WHERE strftime(try_strptime(time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = time
)
SELECT * EXCLUDE (days, last_date) FROM $seasons
