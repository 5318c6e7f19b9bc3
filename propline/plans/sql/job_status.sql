-- Dashboard rows with labels and last / next run times.
WITH last AS (
    SELECT job_id, run_status AS st, run_date, run_time FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id
                                     ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
        FROM agent_history WHERE step_id = 0) WHERE rn = 1
), rows AS (
    SELECT j.job_id, j.name, j.enabled AS en, s, CASE WHEN s IS NULL THEN 0 ELSE 1 END AS hs,
           l.st, l.run_date, l.run_time
    FROM agent_jobs j
    CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(j.schedules) > 0 THEN j.schedules
                                          ELSE [NULL] END) AS s)
    LEFT JOIN last l ON l.job_id = j.job_id
)
SELECT 'PROPSRV01' AS ServerName, name AS JobName, job_id,
       CASE
         WHEN en = 1 AND hs = 1 AND st = 1 THEN 'Active_wSchedule_Successful'
         WHEN en = 1 AND hs = 1 AND st = 0 THEN 'Active_wSchedule_Failure'
         WHEN en = 1 AND hs = 0 AND st = 1 THEN 'Active_Manual_Successful'
         WHEN en = 1 AND hs = 0 AND st = 0 THEN 'Active_Manual_Failure'
         WHEN en = 1 AND st IS NULL THEN 'Active_Never_Executed'
         WHEN en = 0 AND hs = 1 THEN 'Inactive_Scheduled'
         WHEN en = 0 AND hs = 0 THEN 'Inactive_Manual' END AS Category,
       s.name AS ScheduleName,
       CASE WHEN hs = 1 THEN 'Yes' ELSE 'No' END AS HasSchedule,
       CASE s.enabled WHEN 1 THEN 'Enabled' WHEN 0 THEN 'Disabled' ELSE 'N/A' END AS ScheduleStatus,
       CASE s.freq_type WHEN 1 THEN 'One time' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly'
            WHEN 16 THEN 'Monthly' WHEN 32 THEN 'Monthly (relative)'
            WHEN 64 THEN 'When SQL Server Agent starts' WHEN 128 THEN 'Start when CPU idle'
            ELSE 'Unknown' END AS Frequency,
       CASE WHEN en = 1 THEN 'Enabled' ELSE 'Disabled' END AS JobStatus,
       CASE WHEN st IS NULL THEN 'Never Executed' WHEN st = 0 THEN 'Failed' WHEN st = 1 THEN 'Succeeded'
            WHEN st = 2 THEN 'Retry (step failed and retried)' WHEN st = 3 THEN 'Canceled'
            WHEN st = 4 THEN 'In Progress (or Unknown)' ELSE 'Unknown' END AS LastRunStatus,
       CASE WHEN run_date > 0 THEN try_strptime(lpad(CAST(run_date AS VARCHAR), 8, '0')
                                                || lpad(CAST(run_time AS VARCHAR), 6, '0'),
                                                '%Y%m%d%H%M%S') END AS LastRunDateTime,
       CASE WHEN s.next_run_date > 0 THEN try_strptime(lpad(CAST(s.next_run_date AS VARCHAR), 8, '0')
                                                       || lpad(CAST(s.next_run_time AS VARCHAR), 6, '0'),
                                                       '%Y%m%d%H%M%S') END AS NextRunDateTime
FROM rows
ORDER BY LastRunDateTime DESC NULLS LAST
