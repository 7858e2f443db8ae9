-- Label counts per rule set and station, with rules matched by a join.
WITH cells AS (
    UNPIVOT (SELECT reading_id, pm10, pm2_5, co2, temperature, humidity, aqi FROM air_readings)
    ON COLUMNS(* EXCLUDE reading_id) INTO NAME feature VALUE value
), winners AS (
    SELECT rule_set, reading_id, arg_max(coalesce(rule_label, 1), (rule_order, rule_id)) AS label
    FROM cells JOIN alert_rules USING (feature)
    WHERE NOT isnan(value) AND NOT isnan(threshold) AND CASE comparison
        WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold WHEN '==' THEN value = threshold
        WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold END
    GROUP BY ALL
), asked AS (
    SELECT reading_id, station_id, unnest((SELECT list(DISTINCT rule_set) FROM alert_rules)) AS rule_set
    FROM air_readings
)
SELECT rule_set, station_id, coalesce(label, 0) AS label, count(*) AS n_readings
FROM asked LEFT JOIN winners USING (rule_set, reading_id)
GROUP BY ALL
