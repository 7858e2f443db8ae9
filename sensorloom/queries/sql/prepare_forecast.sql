-- Standardized features and four-hour target, split in time order per station.
WITH numbered AS (
    SELECT *, row_number() OVER series AS place,
           epoch_us(dateissuedutc) - lag(epoch_us(dateissuedutc)) OVER series AS gap
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL AND isfinite(pm10)
    WINDOW series AS (PARTITION BY station_id ORDER BY dateissuedutc, reading_id)
), stepped AS (
    SELECT *, coalesce(nullif(median(gap) OVER (PARTITION BY station_id), 0), 3600e6) AS step FROM numbered
), shifted AS (
    SELECT r.*, a.pm10 AS target, CASE WHEN json_valid(r.attrs) THEN r.attrs::JSON END AS doc,
           count(a.pm10) OVER (PARTITION BY r.station_id) AS usable
    FROM stepped r
    LEFT JOIN numbered a ON a.station_id = r.station_id AND a.place = r.place + greatest(floor(4 * 3600e6 / r.step), 1)
), flat AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.battery')::DOUBLE END AS battery,
           CASE WHEN json_type(doc, '$.signal.rssi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.signal.rssi')::DOUBLE END AS rssi
    FROM shifted
), filled AS (
    SELECT reading_id, station_id, target,
           CASE WHEN target IS NULL THEN 'latest' WHEN place > usable * 4 // 5 THEN 'test' ELSE 'train' END AS split,
           CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS pm10,
           CASE WHEN isfinite(temperature) THEN temperature ELSE 0 END AS temperature,
           CASE WHEN isfinite(humidity) THEN humidity ELSE 0 END AS humidity,
           CASE WHEN isfinite(battery) THEN battery ELSE 0 END AS battery,
           CASE WHEN isfinite(rssi) THEN rssi ELSE 0 END AS rssi
    FROM flat
)
SELECT reading_id, station_id, split,
       (pm10 - avg(pm10) OVER ()) / coalesce(nullif(stddev_pop(pm10) OVER (), 0), 1) AS z_pm10,
       (temperature - avg(temperature) OVER ()) / coalesce(nullif(stddev_pop(temperature) OVER (), 0), 1) AS z_temperature,
       (humidity - avg(humidity) OVER ()) / coalesce(nullif(stddev_pop(humidity) OVER (), 0), 1) AS z_humidity,
       (battery - avg(battery) OVER ()) / coalesce(nullif(stddev_pop(battery) OVER (), 0), 1) AS z_battery,
       (rssi - avg(rssi) OVER ()) / coalesce(nullif(stddev_pop(rssi) OVER (), 0), 1) AS z_rssi,
       (target - avg(target) OVER ()) / coalesce(nullif(stddev_pop(target) OVER (), 0), 1) AS z_target
FROM filled
