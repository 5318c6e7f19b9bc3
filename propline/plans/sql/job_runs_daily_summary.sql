-- Outcome runs, failures and busy seconds per job and valid run day.
SELECT job_id, CAST(try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') AS DATE) AS run_day,
       count(*) AS runs, count(*) FILTER (WHERE run_status = 0) AS failures,
       CAST(sum((run_duration // 10000) * 3600 + (run_duration // 100 % 100) * 60 + run_duration % 100)
            AS BIGINT) AS total_seconds
FROM agent_history
WHERE step_id = 0 AND run_date > 0
  AND try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY ALL
