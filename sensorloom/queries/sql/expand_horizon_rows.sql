-- Scored rows and one future row per valid horizon.
WITH entries AS (
    SELECT *, lower(trim(unnest(parts), ' ')) AS entry, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(horizons, ',') AS parts FROM horizon_outputs)
), valid AS (
    SELECT *, try_cast(rtrim(entry, 'hd') AS INT) * CASE WHEN entry LIKE '%d' THEN 24 ELSE 1 END AS hours
    FROM entries
    WHERE regexp_full_match(entry, '[0-9]{1,4}[hd]?')
)
SELECT output_id, 0 AS horizon_index, station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, pm10,
       NULL AS forecast_horizon, NULL AS is_forecast, NULL AS prediction
FROM horizon_outputs
UNION ALL
SELECT output_id, place::INT, station_id, (dateissuedutc AT TIME ZONE 'UTC') + to_hours(hours), NULL,
       entry, true, CASE WHEN isfinite(predictions[place]) THEN predictions[place] END
FROM valid
WHERE hours > 0
