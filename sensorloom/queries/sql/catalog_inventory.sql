-- Columns, kinds and sizes of the sensor tables.
WITH sizes(table_name, row_count) AS (
    SELECT 'air_readings', count(*) FROM air_readings
    UNION ALL SELECT 'smoke_readings', count(*) FROM smoke_readings
    UNION ALL SELECT 'stations', count(*) FROM stations
    UNION ALL SELECT 'saved_forecasts', count(*) FROM saved_forecasts
)
SELECT table_name, column_name, (ordinal_position - 1)::INT AS column_index,
       CASE WHEN regexp_full_match(data_type, '.*INT|INTEGER|DOUBLE|FLOAT|DECIMAL.*') THEN 'numeric'
            WHEN regexp_full_match(data_type, 'DATE|TIMESTAMP.*') THEN 'time' ELSE 'other' END AS kind,
       CASE WHEN kind = 'numeric' THEN 'regression' ELSE 'classification' END AS implied_task, row_count
FROM information_schema.columns JOIN sizes USING (table_name)
