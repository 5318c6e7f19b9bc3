-- History rows of catalogued jobs with job and step names, newest first.
WITH steps AS (
    SELECT job_id, s.step_id AS step_id, s.step_name AS step_name
    FROM (SELECT job_id, unnest(steps) AS s FROM agent_jobs)
)
SELECT h.instance_id, h.job_id, j.name AS JobName, h.run_date, h.run_time, h.run_duration,
       h.run_status, h.message, h.sql_severity, h.step_id, s.step_name
FROM agent_history h
JOIN agent_jobs j ON j.job_id = h.job_id
LEFT JOIN steps s ON s.job_id = h.job_id AND s.step_id = h.step_id
ORDER BY h.run_date DESC, h.run_time DESC, h.instance_id DESC
