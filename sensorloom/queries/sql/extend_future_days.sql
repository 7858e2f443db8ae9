-- Each detector's last reading, repeated for seven days.
WITH newest AS (
    SELECT * FROM smoke_readings
    WHERE utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY utc DESC, serial_number DESC) = 1
)
SELECT device_id, day_ahead::INT AS day_ahead, utc + 86400 * day_ahead AS utc,
       serial_number, temperature_c, humidity_pct, tvoc_ppb, pm2_5
FROM (SELECT *, unnest(range(1, 8)) AS day_ahead FROM newest)
