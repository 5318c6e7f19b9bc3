-- Packed run date/time as timestamp and text; packed duration as HH:MM:SS.
WITH t AS (
    SELECT instance_id, run_date, run_time, run_duration,
           CASE WHEN run_date > 0 THEN try_strptime(lpad(CAST(run_date AS VARCHAR), 8, '0')
                                                    || lpad(CAST(run_time AS VARCHAR), 6, '0'),
                                                    '%Y%m%d%H%M%S') END AS run_at
    FROM agent_history
)
SELECT instance_id, run_at,
       CASE WHEN run_date <= 0 THEN ''
            WHEN run_at IS NOT NULL THEN strftime(run_at, '%Y-%m-%d %H:%M:%S')
            ELSE CAST(run_date AS VARCHAR) || ' ' || CAST(run_time AS VARCHAR) END AS run_at_text,
       printf('%02d:%02d:%02d', run_duration // 10000, run_duration // 100 % 100, run_duration % 100)
           AS duration_text
FROM t
