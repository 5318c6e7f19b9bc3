-- Orders per company and type scheduled since 2017-01-01.
SELECT CompanyId, upper(rtrim(WoType)) AS wo_type, count(*) AS orders
FROM work_orders WHERE DateScheduled >= TIMESTAMP '2017-01-01 00:00:00'
GROUP BY ALL
