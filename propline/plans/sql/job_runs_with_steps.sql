-- Outcome rows with the step rows whose next outcome row (same job) they are.
WITH owner AS (
    SELECT h.*, (SELECT min(o.instance_id) FROM agent_history o
                 WHERE o.job_id = h.job_id AND o.step_id = 0 AND o.instance_id > h.instance_id) AS run_id
    FROM agent_history h WHERE h.step_id <> 0
), steps AS (
    SELECT run_id, list({'instance_id': instance_id, 'step_id': step_id, 'run_status': run_status,
                         'message': message} ORDER BY instance_id) AS steps
    FROM owner WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT o.instance_id, o.job_id, o.run_status,
       CASE o.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
            WHEN 3 THEN 'Canceled' ELSE 'Unknown' END AS status_label,
       o.run_date, o.run_time,
       CAST((o.run_duration // 10000) * 3600 + (o.run_duration // 100 % 100) * 60
            + o.run_duration % 100 AS BIGINT) AS duration_seconds,
       coalesce(s.steps, []) AS steps
FROM agent_history o LEFT JOIN steps s ON s.run_id = o.instance_id
WHERE o.step_id = 0
