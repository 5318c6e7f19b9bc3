-- Jobs whose name contains a match of export*full, ignoring case.
SELECT job_id, name FROM agent_jobs WHERE lower(name) LIKE '%export%full%'
