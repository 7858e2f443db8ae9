-- Each store ends up with every cleaned reading once, marked by the save that brought it.
SELECT unnest(['files', 'catalog']) AS store, reading_id, station_id, dateissuedutc, pm10,
       CASE WHEN received_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 2 ELSE 3 END AS save_number, 5 AS n_columns
FROM air_readings
WHERE isfinite(pm10) AND pm10 <> 0
