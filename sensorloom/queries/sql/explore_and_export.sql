-- Daily means at northern roadside stations.
SELECT strftime(dateissuedutc AT TIME ZONE 'UTC', '%Y-%m-%dT00:00:00Z') AS bucket,
       floor(avg(pm10) FILTER (isfinite(pm10) AND pm10 <> 0) * 1000 + 0.5000001) / 1000 AS pm10,
       floor(avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 <> 0) * 1000 + 0.5000001) / 1000 AS pm2_5,
       floor(avg(co2) FILTER (isfinite(co2) AND co2 <> 0) * 1000 + 0.5000001) / 1000 AS co2
FROM air_readings JOIN stations USING (station_id)
WHERE contains(lower(district), 'north') AND contains(lower(site_type), 'traf')
  AND (dateissuedutc AT TIME ZONE 'UTC')::DATE BETWEEN '2025-02-01' AND '2025-03-15'
GROUP BY bucket
