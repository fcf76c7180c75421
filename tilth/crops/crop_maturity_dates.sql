WITH growth AS (
    SELECT planting_id, date, maturity_gdd, count(date) OVER so_far AS counted_days,
           sum(greatest((high + low) / 2 - base_temperature, 0)) OVER so_far AS accumulated_gdd,
           CASE WHEN round(accumulated_gdd, 6) >= maturity_gdd THEN date END AS maturity_date
    FROM plantings
    JOIN crops USING (crop_id)
    LEFT JOIN $days weather
           ON weather.site_id = plantings.site_id AND high IS NOT NULL AND date BETWEEN sown_on AND sown_on + 179
    WHERE sown_on IS NOT NULL
    WINDOW so_far AS (PARTITION BY planting_id ORDER BY date)
)
SELECT planting_id, maturity_date, accumulated_gdd, counted_days
FROM growth
QUALIFY row_number() OVER (PARTITION BY planting_id ORDER BY maturity_date NULLS LAST, date DESC) = 1
