-- Monthly opened, finished and open orders per company up to September 2026, each month counted anew from the orders.
WITH o AS (
    SELECT CompanyId, DateCreated,
           greatest(DateCreated, least(nullif(DateWorkCompleted, TIMESTAMP '1900-01-01'),
                                       nullif(DateClosed, TIMESTAMP '1900-01-01'),
                                       nullif(DateCancelled, TIMESTAMP '1900-01-01'))) AS ended,
           coalesce(nullif(DateWorkCompleted, TIMESTAMP '1900-01-01'), nullif(DateClosed, TIMESTAMP '1900-01-01'),
                    nullif(DateCancelled, TIMESTAMP '1900-01-01')) IS NOT NULL AS has_ended
    FROM work_orders WHERE DateCreated <> TIMESTAMP '1900-01-01' AND DateCreated < TIMESTAMP '2026-10-01'
), m AS (
    SELECT CompanyId, unnest(generate_series(date_trunc('month', min(DateCreated)), TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS month
    FROM o GROUP BY CompanyId
)
SELECT m.CompanyId, CAST(m.month AS DATE) AS month,
       count(*) FILTER (WHERE DateCreated >= month) AS opened,
       count(*) FILTER (WHERE has_ended AND ended >= month AND ended < month + INTERVAL 1 MONTH) AS finished,
       count(*) FILTER (WHERE NOT has_ended OR ended >= month + INTERVAL 1 MONTH) AS open_at_end
FROM m JOIN o ON o.CompanyId = m.CompanyId AND o.DateCreated < m.month + INTERVAL 1 MONTH
GROUP BY ALL
