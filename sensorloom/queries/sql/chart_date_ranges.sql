-- Each time chart's live date range.
WITH charts AS (
    SELECT *, (SELECT max(dateissuedutc AT TIME ZONE 'UTC') FROM air_readings) AS newest
    FROM dashboard_charts
    WHERE x_axis_col = 'dateissuedutc'
), judged AS (
    SELECT *, CASE WHEN range_start IS NULL AND range_end IS NULL THEN 'default'
                   WHEN newest > range_end + INTERVAL 60 SECOND THEN 'extended' ELSE 'saved' END AS origin
    FROM charts
), ranges AS (
    SELECT chart_id, origin,
           CASE WHEN origin = 'default' THEN (newest - INTERVAL 1 MONTH)::DATE ELSE range_start END AS start_date,
           CASE WHEN origin = 'saved' THEN range_end ELSE newest::DATE END AS end_date
    FROM judged
)
SELECT *, (
    SELECT count(*) FROM air_readings
    WHERE (dateissuedutc AT TIME ZONE 'UTC')::DATE BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
) AS n_readings
FROM ranges
