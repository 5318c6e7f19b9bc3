-- Job-and-schedule rows in category Active_wSchedule_Failure (case-insensitive).
WITH last AS (
    SELECT job_id, run_status AS st FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id
                                     ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
        FROM agent_history WHERE step_id = 0) WHERE rn = 1
)
SELECT j.job_id, j.name AS JobName, s.schedule_id AS schedule_id, 'Active_wSchedule_Failure' AS Category
FROM agent_jobs j
CROSS JOIN LATERAL (SELECT unnest(j.schedules) AS s)
JOIN last l ON l.job_id = j.job_id
WHERE j.enabled = 1 AND l.st = 0
