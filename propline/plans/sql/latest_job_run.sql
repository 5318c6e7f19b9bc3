-- Newest outcome row (step 0) per job id: greatest run_date, run_time, instance_id.
SELECT job_id, instance_id, run_status, run_date, run_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
    FROM agent_history WHERE step_id = 0
) WHERE rn = 1
