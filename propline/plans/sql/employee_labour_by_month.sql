-- Events, minutes and distinct orders per employee and month (copies once).
SELECT EmployeeId, CAST(date_trunc('month', WoHistoryDate) AS DATE) AS month,
       count(*) AS events, CAST(sum(MinutesWorked) AS BIGINT) AS minutes,
       count(DISTINCT WorkOrderId) AS orders
FROM (SELECT DISTINCT * FROM wo_history) WHERE EmployeeId IS NOT NULL
GROUP BY ALL
