-- Each experiment's newest run.
SELECT experiment_id, run_id, model_name, run_status, start_time AT TIME ZONE 'UTC' AS start_time,
       'runs:/' || run_id || '/model' AS model_uri, count(*) OVER (PARTITION BY experiment_id) AS n_runs
FROM training_runs
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
