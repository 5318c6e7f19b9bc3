-- Non-null notify addresses per job, sorted by exact text, joined with ';'.
SELECT job_id, string_agg(e, ';' ORDER BY e) AS recipients
FROM (SELECT job_id, unnest(notify_emails) AS e FROM agent_jobs)
WHERE e IS NOT NULL
GROUP BY job_id
