-- Orders open at 2026-10-01 (created, not completed / closed / cancelled by then) per company, type and age.
WITH o AS (
    SELECT CompanyId, upper(rtrim(WoType)) AS wo_type, DateCreated,
           CAST(floor(epoch(TIMESTAMP '2026-10-01 00:00:00' - DateCreated) / 86400) AS BIGINT) AS age
    FROM work_orders
    WHERE DateCreated <= TIMESTAMP '2026-10-01 00:00:00'
      AND (DateWorkCompleted IS NULL OR DateWorkCompleted = TIMESTAMP '1900-01-01' OR DateWorkCompleted > TIMESTAMP '2026-10-01 00:00:00')
      AND (DateClosed IS NULL OR DateClosed = TIMESTAMP '1900-01-01' OR DateClosed > TIMESTAMP '2026-10-01 00:00:00')
      AND (DateCancelled IS NULL OR DateCancelled = TIMESTAMP '1900-01-01' OR DateCancelled > TIMESTAMP '2026-10-01 00:00:00')
)
SELECT CompanyId, wo_type,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_bucket,
       count(*) AS open_orders, min(DateCreated) AS oldest_created
FROM o GROUP BY ALL
