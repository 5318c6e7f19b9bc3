-- One alert per failed outcome row: job name, sorted recipients and error codes.
WITH rec AS (
    SELECT job_id, string_agg(e, ';' ORDER BY e) AS recipients
    FROM (SELECT job_id, unnest(notify_emails) AS e FROM agent_jobs) WHERE e IS NOT NULL GROUP BY job_id
), codes AS (
    SELECT instance_id, list_filter([
        CASE WHEN contains(lower(message), lower('Failed to send failure email notification')) THEN 'notify_failed' END,
        CASE WHEN contains(lower(message), lower('Failed to execute .bat file')) THEN 'bat_failed' END,
        CASE WHEN contains(lower(message), lower('does not exist or is inaccessible')) THEN 'object_missing' END,
        CASE WHEN contains(lower(message), lower('Failed to execute SQL script')) THEN 'script_failed' END,
        CASE WHEN contains(lower(message), lower('SQL Insert into')) THEN 'insert_failed' END,
        CASE WHEN contains(lower(message), lower('CSV file not found')) THEN 'file_missing' END,
        CASE WHEN contains(lower(message), lower('No data inserted into table')) THEN 'no_rows' END,
        CASE WHEN contains(lower(message), lower('String or binary data would be truncated')) THEN 'truncated' END,
        CASE WHEN contains(lower(message), lower('MainScriptStart')) THEN 'script_start' END
    ], lambda x: x IS NOT NULL) AS c
    FROM agent_history
)
SELECT h.instance_id, h.job_id, j.name AS JobName, h.run_date, h.run_time, r.recipients,
       CASE WHEN len(c.c) > 0 THEN c.c ELSE ['other'] END AS codes
FROM agent_history h
LEFT JOIN agent_jobs j ON j.job_id = h.job_id
LEFT JOIN rec r ON r.job_id = h.job_id
JOIN codes c ON c.instance_id = h.instance_id
WHERE h.step_id = 0 AND h.run_status = 0
