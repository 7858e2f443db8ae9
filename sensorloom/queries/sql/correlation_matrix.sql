-- Pairwise-complete correlations of the detector columns.
WITH cells AS MATERIALIZED (
    SELECT line, name, CASE WHEN isfinite(value) THEN value END AS value
    FROM (SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (serial_number, device_id, utc))::DOUBLE
          FROM smoke_readings)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE line)))
), pairs AS (
    SELECT a.name AS col_x, b.name AS col_y, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (line)
)
SELECT col_x, col_y, count(x) AS n_pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
