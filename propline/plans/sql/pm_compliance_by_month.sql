-- PM orders not cancelled: scheduled, completed and on-time per company and month.
SELECT CompanyId, CAST(date_trunc('month', DateScheduled) AS DATE) AS month,
       count(*) AS scheduled,
       count(*) FILTER (WHERE DateWorkCompleted IS NOT NULL
                          AND DateWorkCompleted <> TIMESTAMP '1900-01-01 00:00:00') AS completed,
       count(*) FILTER (WHERE DateWorkCompleted IS NOT NULL
                          AND DateWorkCompleted <> TIMESTAMP '1900-01-01 00:00:00'
                          AND DateWorkCompleted <= DateScheduled) AS on_time
FROM work_orders
WHERE upper(rtrim(WoType)) = 'PM'
  AND (DateCancelled IS NULL OR DateCancelled = TIMESTAMP '1900-01-01 00:00:00')
GROUP BY ALL
