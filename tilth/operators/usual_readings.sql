-- The readings with temperature in °C and precipitation in mm; null where the unit is unknown.
SELECT * REPLACE (
    CASE temperature_2m_unit WHEN '°C' THEN temperature_2m WHEN '°F' THEN (temperature_2m - 32) / 1.8 END AS temperature_2m,
    CASE precipitation_unit WHEN 'mm' THEN precipitation WHEN 'inch' THEN precipitation * 25.4 END AS precipitation)
FROM $readings
