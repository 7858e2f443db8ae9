-- A prediction column and a future time per horizon.
WITH listed AS (
    SELECT *, [lower(trim(entry, ' ')) FOR entry IN string_split(horizons, ',')] AS entries,
           coalesce(len(entries) = len(predictions), false) AS named, dateissuedutc AT TIME ZONE 'UTC' AS issued,
           [CASE WHEN isfinite(value) THEN value END FOR value IN predictions] AS finite_values
    FROM horizon_outputs
)
SELECT output_id, named,
       CASE WHEN named THEN finite_values[list_position(entries, '1h')] END AS prediction_1h,
       CASE WHEN named THEN finite_values[list_position(entries, '6h')] END AS prediction_6h,
       CASE WHEN named THEN finite_values[list_position(entries, '1d')] END AS prediction_1d,
       CASE WHEN named AND list_contains(entries, '1h') THEN issued + INTERVAL 1 HOUR END AS timestamp_1h,
       CASE WHEN named AND list_contains(entries, '6h') THEN issued + INTERVAL 6 HOUR END AS timestamp_6h,
       CASE WHEN named AND list_contains(entries, '1d') THEN issued + INTERVAL 24 HOUR END AS timestamp_1d
FROM listed
