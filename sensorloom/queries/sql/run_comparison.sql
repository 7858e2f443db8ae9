-- All runs with their final metrics side by side.
WITH final AS (
    SELECT * FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY metric_step DESC, logged_ms DESC, metric_value DESC
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) AS recency
    FROM training_runs
)
SELECT run_id, experiment_id, recency, coalesce(run_name, '') AS run_name, coalesce(model_name, '') AS model_name,
       count(metric_name) AS n_metrics,
       max(metric_value) FILTER (metric_name = 'test_accuracy') AS test_accuracy,
       max(metric_value) FILTER (metric_name = 'test_f1_weighted') AS test_f1_weighted,
       max(metric_value) FILTER (metric_name = 'test_rmse') AS test_rmse,
       max(metric_value) FILTER (metric_name = 'test_r2_score') AS test_r2_score,
       max(metric_value) FILTER (metric_name = 'silhouette_score') AS silhouette_score,
       max(metric_value) FILTER (metric_name = 'train_loss') AS train_loss
FROM runs LEFT JOIN final USING (run_id)
GROUP BY ALL
