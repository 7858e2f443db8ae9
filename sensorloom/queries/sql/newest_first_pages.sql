-- All readings on pages of 50, newest first.
SELECT reading_id, station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc,
       place // 50 + 1 AS page_number, (place % 50 + 1)::INT AS page_row
FROM (SELECT *, row_number() OVER (ORDER BY dateissuedutc DESC NULLS LAST, reading_id) - 1 AS place FROM air_readings)
