-- The last reading to arrive per station and time.
SELECT station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, reading_id, pm10, pm2_5, co2, temperature, humidity,
       count(*) OVER (PARTITION BY station_id, dateissuedutc) AS n_versions
FROM air_readings
WHERE dateissuedutc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, dateissuedutc ORDER BY received_at DESC, reading_id DESC) = 1
