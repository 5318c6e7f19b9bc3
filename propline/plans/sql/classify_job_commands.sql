-- Label of each step command by keyword rules, first match wins.
WITH s AS (
    SELECT job_id, st.step_id AS step_id, st.command AS command
    FROM (SELECT job_id, unnest(steps) AS st FROM agent_jobs)
    WHERE st.command IS NOT NULL
)
SELECT job_id, step_id, command,
       CASE WHEN upper(command) LIKE '%IMPORT%' AND upper(command) LIKE '%AREA%' THEN 'import_area'
            WHEN upper(command) LIKE '%IMPORT%' AND upper(command) LIKE '%CONTACT%' THEN 'import_contact'
            WHEN upper(command) LIKE '%IMPORT%' AND upper(command) LIKE '%LEASE%' THEN 'import_lease'
            WHEN upper(command) LIKE '%EXPORT%' AND upper(command) LIKE '%CONTACT%' THEN 'export_contact'
            WHEN upper(command) LIKE '%EXPORT%' AND upper(command) LIKE '%PMFULL%' THEN 'export_pmfull'
            WHEN upper(command) LIKE '%EXPORT%' AND upper(command) LIKE '%TRFULL%' THEN 'export_trfull'
       END AS label
FROM s
