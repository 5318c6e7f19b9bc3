-- Rows per health category, seven categories always listed.
WITH last AS (
    SELECT job_id, run_status AS st FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id
                                     ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
        FROM agent_history WHERE step_id = 0) WHERE rn = 1
), rows AS (
    SELECT j.enabled AS en, CASE WHEN s IS NULL THEN 0 ELSE 1 END AS hs, l.st
    FROM agent_jobs j
    CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(j.schedules) > 0 THEN j.schedules
                                          ELSE [NULL] END) AS s)
    LEFT JOIN last l ON l.job_id = j.job_id
), cat AS (
    SELECT CASE
         WHEN en = 1 AND hs = 1 AND st = 1 THEN 'Active_wSchedule_Successful'
         WHEN en = 1 AND hs = 1 AND st = 0 THEN 'Active_wSchedule_Failure'
         WHEN en = 1 AND hs = 0 AND st = 1 THEN 'Active_Manual_Successful'
         WHEN en = 1 AND hs = 0 AND st = 0 THEN 'Active_Manual_Failure'
         WHEN en = 1 AND st IS NULL THEN 'Active_Never_Executed'
         WHEN en = 0 AND hs = 1 THEN 'Inactive_Scheduled'
         WHEN en = 0 AND hs = 0 THEN 'Inactive_Manual' END AS c
    FROM rows
), names(ordinal, Category) AS (
    VALUES (1, 'Active_wSchedule_Successful'), (2, 'Active_wSchedule_Failure'),
           (3, 'Active_Manual_Successful'), (4, 'Active_Manual_Failure'),
           (5, 'Active_Never_Executed'), (6, 'Inactive_Scheduled'), (7, 'Inactive_Manual')
)
SELECT CAST(n.ordinal AS INTEGER) AS ordinal, n.Category,
       CAST((SELECT count(*) FROM cat WHERE cat.c = n.Category) AS BIGINT) AS job_count
FROM names n ORDER BY ordinal
