WITH points AS (
    SELECT site_id, date, sum(sunshine_duration) / daylight_duration AS x,
           0.0036 * sum(direct_radiation + diffuse_radiation) AS y
    FROM $readings JOIN $sun_times USING (site_id, date)
    WHERE direct_radiation + diffuse_radiation + sunshine_duration IS NOT NULL AND daylight_duration > 0
    GROUP BY site_id, date, daylight_duration
    HAVING count(*) = 24
)
SELECT site_id, CAST(month(date) AS INTEGER) AS month, count(*) AS days,
       CASE WHEN days >= 3 AND count(DISTINCT round(x, 6)) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN intercept IS NOT NULL THEN regr_slope(y, x) END AS slope,
       CASE WHEN intercept IS NOT NULL AND count(DISTINCT round(y, 6)) > 1 THEN pow(corr(y, x), 2) END AS r_squared
FROM points
GROUP BY site_id, month(date)
