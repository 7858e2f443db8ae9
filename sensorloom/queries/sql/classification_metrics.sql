-- Scores of fine-dust limits as a classifier of air-quality levels.
WITH judged AS (
    SELECT aqi_level AS truth,
           CASE WHEN isnan(pm2_5) THEN 'Good' WHEN pm2_5 > 115 THEN 'Severe' WHEN pm2_5 > 80 THEN 'Poor'
                WHEN pm2_5 > 52 THEN 'Moderate' WHEN pm2_5 > 24 THEN 'Fair' ELSE 'Good' END AS guess
    FROM air_readings
    WHERE aqi_level IS NOT NULL
), counts AS (
    SELECT class_label, count(*) FILTER (truth = class_label) AS n_true,
           count(*) FILTER (guess = class_label) AS n_predicted, count(*) FILTER (truth = guess) AS n_correct
    FROM (SELECT *, unnest(list_distinct([truth, guess])) AS class_label FROM judged)
    GROUP BY class_label
), scores AS (
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM counts
)
SELECT *, sum(n_correct) OVER () / sum(n_true) OVER () AS accuracy,
       sum(class_precision * n_true) OVER () / sum(n_true) OVER () AS weighted_precision,
       sum(class_recall * n_true) OVER () / sum(n_true) OVER () AS weighted_recall,
       sum(class_f1 * n_true) OVER () / sum(n_true) OVER () AS weighted_f1
FROM scores
