-- Outcome rows lasting more than three times their job's lower median.
WITH d AS (
    SELECT instance_id, job_id,
           CAST((run_duration // 10000) * 3600 + (run_duration // 100 % 100) * 60 + run_duration % 100
                AS BIGINT) AS duration_seconds
    FROM agent_history WHERE step_id = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY duration_seconds) AS pos,
           count(*) OVER (PARTITION BY job_id) AS n
    FROM d
), med AS (
    SELECT job_id, duration_seconds AS median_seconds FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT d.instance_id, d.job_id, d.duration_seconds, m.median_seconds
FROM d JOIN med m ON m.job_id = d.job_id
WHERE m.median_seconds > 0 AND d.duration_seconds > 3 * m.median_seconds
