-- Health category per job and schedule element.
WITH last AS (
    SELECT job_id, run_status AS last_status FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id
                                     ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
        FROM agent_history WHERE step_id = 0) WHERE rn = 1
), rows AS (
    SELECT j.job_id, j.name AS JobName, j.enabled, s.schedule_id AS schedule_id,
           CASE WHEN s IS NULL THEN 0 ELSE 1 END AS HasSchedule
    FROM agent_jobs j
    CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(j.schedules) > 0 THEN j.schedules
                                          ELSE [NULL] END) AS s)
)
SELECT r.job_id, r.JobName, r.schedule_id, CAST(r.HasSchedule AS INTEGER) AS HasSchedule, l.last_status,
       CASE
         WHEN enabled = 1 AND HasSchedule = 1 AND last_status = 1 THEN 'Active_wSchedule_Successful'
         WHEN enabled = 1 AND HasSchedule = 1 AND last_status = 0 THEN 'Active_wSchedule_Failure'
         WHEN enabled = 1 AND HasSchedule = 0 AND last_status = 1 THEN 'Active_Manual_Successful'
         WHEN enabled = 1 AND HasSchedule = 0 AND last_status = 0 THEN 'Active_Manual_Failure'
         WHEN enabled = 1 AND last_status IS NULL THEN 'Active_Never_Executed'
         WHEN enabled = 0 AND HasSchedule = 1 THEN 'Inactive_Scheduled'
         WHEN enabled = 0 AND HasSchedule = 0 THEN 'Inactive_Manual'
       END AS Category
FROM rows r LEFT JOIN last l ON l.job_id = r.job_id
