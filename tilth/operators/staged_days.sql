-- The rows of daily staging whose day is valid.
SELECT *, CAST(try_strptime(time, '%Y-%m-%d') AS DATE) AS date
FROM daily_data
WHERE strftime(try_strptime(time, '%Y-%m-%d'), '%Y-%m-%d') = time
