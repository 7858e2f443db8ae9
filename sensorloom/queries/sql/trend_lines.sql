-- Each station's least-squares line of coarse on fine dust.
WITH points AS (
    SELECT station_id, CASE WHEN isfinite(pm2_5) THEN pm2_5 ELSE 0 END AS x,
           CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS y
    FROM air_readings
), fitted AS (
    SELECT station_id, count(*) AS n_points,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           min(x) AS x_min, max(x) AS x_max
    FROM points
    GROUP BY station_id
)
SELECT *, intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max FROM fitted
