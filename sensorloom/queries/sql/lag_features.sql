-- Earlier values, changes and gaps per station.
SELECT reading_id, station_id, pm2_5,
       lag(pm2_5, 1) OVER series AS lag_1,
       lag(pm2_5, 2) OVER series AS lag_2,
       lag(pm2_5, 3) OVER series AS lag_3,
       lag(pm2_5, 24) OVER series AS lag_24,
       pm2_5 - lag(pm2_5) OVER series AS change,
       (epoch_us(dateissuedutc) - lag(epoch_us(dateissuedutc)) OVER series) // 1000 AS gap_ms
FROM air_readings
WHERE dateissuedutc IS NOT NULL AND isfinite(pm2_5)
WINDOW series AS (PARTITION BY station_id ORDER BY dateissuedutc, reading_id)
