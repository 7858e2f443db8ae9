-- The five newest points of each line in every saved time chart.
WITH charts AS (
    SELECT *, unnest(list_distinct(y_axis_cols)) AS measure,
           CASE WHEN range_start IS NULL AND range_end IS NULL
                THEN (SELECT max(dateissuedutc AT TIME ZONE 'UTC')::DATE FROM air_readings) - INTERVAL 1 MONTH
                ELSE range_start END AS first_day
    FROM dashboard_charts
    WHERE x_axis_col = 'dateissuedutc' AND time_grain IN ('hour', 'day', 'week', 'month')
), readings AS (
    SELECT *, dateissuedutc AT TIME ZONE 'UTC' AS issued FROM air_readings LEFT JOIN stations USING (station_id)
), shown AS (
    SELECT chart_id, dashboard_id, measure, date_trunc(time_grain, issued) AS bucket_start,
           CASE measure WHEN 'pm10' THEN pm10 WHEN 'pm2_5' THEN pm2_5 WHEN 'co2' THEN co2
                WHEN 'temperature' THEN temperature WHEN 'humidity' THEN humidity WHEN 'aqi' THEN aqi END AS value
    FROM charts JOIN readings ON issued >= coalesce(first_day, '-infinity')
    WHERE measure IN ('pm10', 'pm2_5', 'co2', 'temperature', 'humidity', 'aqi') AND NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(text_filters) AS f)
        WHERE f.col IN ('district', 'site_type', 'aqi_level') AND f.val <> '' AND NOT contains(lower(coalesce(
            CASE f.col WHEN 'district' THEN district WHEN 'site_type' THEN site_type ELSE aqi_level END, 'null'
        )), lower(f.val))
    )
), points AS (
    SELECT chart_id, bucket_start, measure, dashboard_id,
           floor(avg(value) FILTER (isfinite(value) AND value <> 0) * 1000 + 0.5000001) / 1000 AS mean_value
    FROM shown
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY chart_id, measure ORDER BY bucket_start DESC) AS line_number
FROM points
QUALIFY line_number <= 5
