-- The readings that break a limit, with their stations.
SELECT reading_id, station_id, station_name, district, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc,
       CASE WHEN co2 > 1000 AND NOT isnan(co2) THEN 'co2' ELSE 'pm10' END AS fired_by,
       CASE fired_by WHEN 'co2' THEN co2 ELSE pm10 END AS fired_value
FROM air_readings LEFT JOIN stations USING (station_id)
WHERE (pm10 > 100 AND NOT isnan(pm10)) OR (co2 > 1000 AND NOT isnan(co2))
