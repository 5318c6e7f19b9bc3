-- Error codes of failed history rows: every rule whose text occurs, ignoring case.
WITH r AS (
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
    ], lambda x: x IS NOT NULL) AS codes
    FROM agent_history WHERE run_status = 0
)
SELECT instance_id, CASE WHEN len(codes) > 0 THEN codes ELSE ['other'] END AS codes FROM r
