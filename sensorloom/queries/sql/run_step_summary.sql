-- Planned, executed and failed steps per experiment.
SELECT experiment_id, count(*) AS n_runs,
       coalesce(sum(len(steps)), 0)::BIGINT AS total_steps,
       coalesce(sum(len([step FOR step IN steps IF step.outcome IS NOT NULL])), 0)::BIGINT AS executed_steps,
       coalesce(sum(len([step FOR step IN steps IF step.outcome = 'failed'])), 0)::BIGINT AS failed_steps,
       coalesce(100 * (executed_steps - failed_steps) / nullif(total_steps, 0), 0) AS success_pct
FROM training_runs
GROUP BY experiment_id
