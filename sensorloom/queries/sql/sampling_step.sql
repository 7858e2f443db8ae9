-- The median and largest gap between each station's readings.
WITH gaps AS (
    SELECT station_id, (epoch_us(dateissuedutc) - lag(epoch_us(dateissuedutc)) OVER series) / 1000 AS gap_ms
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY dateissuedutc)
)
SELECT station_id, count(gap_ms) AS n_gaps, median(gap_ms) AS median_gap_ms, max(gap_ms) AS max_gap_ms
FROM gaps
GROUP BY station_id
