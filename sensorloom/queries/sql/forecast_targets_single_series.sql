-- Temperature one and six hours later in one series of all detectors.
WITH numbered AS (
    SELECT *, row_number() OVER series - 1 AS row_index, utc - lag(utc) OVER series AS gap
    FROM (SELECT DISTINCT * FROM smoke_readings WHERE utc IS NOT NULL AND isfinite(temperature_c))
    WINDOW series AS (ORDER BY utc, serial_number)
), shifts AS (
    SELECT *, greatest(floor(3600 / step), 1)::BIGINT AS shift_1h, greatest(floor(21600 / step), 1)::BIGINT AS shift_6h
    FROM (SELECT *, coalesce(nullif(median(gap) OVER (), 0), 3600) AS step FROM numbered)
)
SELECT r.serial_number, r.row_index, r.temperature_c, shift_1h, shift_6h,
       a.temperature_c AS target_1h, b.temperature_c AS target_6h
FROM shifts r
LEFT JOIN numbered a ON a.row_index = r.row_index + shift_1h
LEFT JOIN numbered b ON b.row_index = r.row_index + shift_6h
