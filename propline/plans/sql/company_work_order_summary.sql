-- Orders per company, upper-cased trimmed type and status.
SELECT CompanyId, upper(rtrim(WoType)) AS wo_type, WoStatusDescription, count(*) AS orders
FROM work_orders GROUP BY ALL
