-- Weekly population stability against the baseline before March 3rd.
WITH cells AS (
    SELECT measure, value, issued < '2025-03-03' AS is_base, date_trunc('week', issued)::DATE AS week_start
    FROM (SELECT dateissuedutc AT TIME ZONE 'UTC' AS issued, pm10, pm2_5, co2, temperature, humidity FROM air_readings)
    UNPIVOT (value FOR measure IN (pm10, pm2_5, co2, temperature, humidity))
    WHERE issued IS NOT NULL AND isfinite(value)
), edges AS (
    SELECT measure, [sorted[(i * len(sorted) + 9) // 10] FOR i IN range(1, 10)] AS edges
    FROM (SELECT measure, list(value ORDER BY value) AS sorted FROM cells WHERE is_base GROUP BY measure)
), periods AS (
    SELECT measure, CASE WHEN NOT is_base THEN week_start END AS week_start, count(*) AS n, avg(value) AS mean,
           stddev_pop(value) AS std, histogram(len([edge FOR edge IN edges IF edge < value])) AS buckets
    FROM cells JOIN edges USING (measure)
    GROUP BY ALL
), shares AS (
    SELECT *, [greatest(coalesce(buckets[i], 0) / n, 0.0001) FOR i IN range(10)] AS share FROM periods
), compared AS (
    SELECT w.measure, w.week_start, b.n AS n_base, w.n AS n_week, b.mean AS mean_base, w.mean AS mean_week,
           b.std AS std_base, w.std AS std_week,
           list_sum([(w.share[i] - b.share[i]) * ln(w.share[i] / b.share[i]) FOR i IN range(1, 11)]) AS psi
    FROM shares w JOIN shares b ON w.measure = b.measure AND w.week_start IS NOT NULL AND b.week_start IS NULL
)
SELECT *, psi > 0.2 AS drifted FROM compared
