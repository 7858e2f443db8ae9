-- Coarse dust one hour, six hours and a day later, shifted by rows.
WITH numbered AS (
    SELECT *, row_number() OVER series AS place,
           epoch_us(dateissuedutc) - lag(epoch_us(dateissuedutc)) OVER series AS gap
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL AND isfinite(pm10)
    WINDOW series AS (PARTITION BY station_id ORDER BY dateissuedutc, reading_id)
), stepped AS (
    SELECT *, coalesce(nullif(median(gap) OVER (PARTITION BY station_id), 0), 3600e6) AS step FROM numbered
)
SELECT r.reading_id, r.station_id, r.dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, r.pm10,
       a.pm10 AS target_1h, b.pm10 AS target_6h, c.pm10 AS target_1d,
       a.pm10 IS NULL OR b.pm10 IS NULL OR c.pm10 IS NULL AS is_latest
FROM stepped r
LEFT JOIN numbered a ON a.station_id = r.station_id AND a.place = r.place + greatest(floor(1 * 3600e6 / r.step), 1)
LEFT JOIN numbered b ON b.station_id = r.station_id AND b.place = r.place + greatest(floor(6 * 3600e6 / r.step), 1)
LEFT JOIN numbered c ON c.station_id = r.station_id AND c.place = r.place + greatest(floor(24 * 3600e6 / r.step), 1)
