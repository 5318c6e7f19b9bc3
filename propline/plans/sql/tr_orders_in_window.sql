-- Company 500001 TR orders scheduled in the 90 days before 2026-10-01, known request source.
SELECT WorkOrderId, DisplayId, DateScheduled,
       CASE WHEN IsProactive = 1 THEN 'Yes' ELSE 'No' END AS Proactive,
       CASE WHEN IsProactive = 1 THEN EmployeeRequestedFullName ELSE ContactName END AS RequestedBy,
       RequestSourceDescription AS RequestSource, BulletinType
FROM work_orders
WHERE CompanyId = 500001 AND upper(rtrim(WoType)) = 'TR'
  AND DateScheduled >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 90 DAY
  AND RequestSourceDescription IS NOT NULL
