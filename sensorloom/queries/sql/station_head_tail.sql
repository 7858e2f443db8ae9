-- Each station's first and last five readings.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY dateissuedutc, reading_id) AS line_number,
           count(*) OVER (PARTITION BY station_id) AS n_readings
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL
)
SELECT reading_id, station_id,
       CASE WHEN n_readings <= 20 THEN 'all' WHEN line_number <= 5 THEN 'head' ELSE 'tail' END AS section,
       line_number, n_readings, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, pm2_5
FROM numbered
WHERE n_readings <= 20 OR line_number <= 5 OR line_number > n_readings - 5
