-- Longest and current streak of consecutive failed outcomes per job.
WITH o AS (
    SELECT job_id, run_status,
           row_number() OVER (PARTITION BY job_id ORDER BY run_date, run_time, instance_id) AS pos
    FROM agent_history WHERE step_id = 0
), streak AS (
    SELECT job_id, pos, run_status,
           pos - coalesce(max(CASE WHEN run_status <> 0 THEN pos END)
                              OVER (PARTITION BY job_id ORDER BY pos ROWS UNBOUNDED PRECEDING), 0) AS len
    FROM o
)
SELECT job_id, count(*) AS outcomes,
       CAST(max(CASE WHEN run_status = 0 THEN len ELSE 0 END) AS BIGINT) AS longest_failure_streak,
       CAST(arg_max(CASE WHEN run_status = 0 THEN len ELSE 0 END, pos) AS BIGINT) AS current_failure_streak
FROM streak GROUP BY job_id
