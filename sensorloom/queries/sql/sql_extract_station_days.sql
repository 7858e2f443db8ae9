-- A daily table per station with its rank in the district.
WITH days AS (
    SELECT station_id, (dateissuedutc AT TIME ZONE 'UTC')::DATE AS reading_day, district, count(*) AS n_readings,
           count(DISTINCT dateissuedutc) AS n_times, avg(pm10) FILTER (isfinite(pm10)) AS mean_pm10,
           max(pm10) FILTER (isfinite(pm10)) AS max_pm10
    FROM air_readings LEFT JOIN stations USING (station_id)
    WHERE dateissuedutc IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN max_pm10 IS NOT NULL THEN 1 + (
    SELECT count(*)::INT FROM days other
    WHERE other.district IS NOT DISTINCT FROM days.district AND other.reading_day = days.reading_day
      AND other.max_pm10 > days.max_pm10
) END AS district_rank
FROM days
