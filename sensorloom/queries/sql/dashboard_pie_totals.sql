-- The slices of every saved pie or donut chart.
WITH readings AS (
    SELECT *, unnest(['district', 'site_type', 'aqi_level']) AS x_axis_col,
           unnest([district, site_type, aqi_level]) AS category
    FROM air_readings LEFT JOIN stations USING (station_id)
), shown AS (
    SELECT chart_id, coalesce(category, 'null') AS category, y_axis_cols[1] AS measure,
           CASE y_axis_cols[1] WHEN 'pm10' THEN pm10 WHEN 'pm2_5' THEN pm2_5 WHEN 'co2' THEN co2
                WHEN 'temperature' THEN temperature WHEN 'humidity' THEN humidity WHEN 'aqi' THEN aqi END AS value
    FROM dashboard_charts JOIN readings USING (x_axis_col)
    WHERE chart_type IN ('pie', 'donut') AND NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(text_filters) AS f)
        WHERE f.col IN ('district', 'site_type', 'aqi_level') AND f.val <> '' AND NOT contains(lower(coalesce(
            CASE f.col WHEN 'district' THEN district WHEN 'site_type' THEN site_type ELSE aqi_level END, 'null'
        )), lower(f.val))
    )
)
SELECT chart_id, category, count(*) AS n_readings,
       sum(CASE WHEN isfinite(value) THEN value ELSE 0 END)
           FILTER (measure IN ('pm10', 'pm2_5', 'co2', 'temperature', 'humidity', 'aqi')) AS total
FROM shown
GROUP BY ALL
