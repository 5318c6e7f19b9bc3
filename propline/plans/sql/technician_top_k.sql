-- Top five employees by minutes per company and month.
WITH m AS (
    SELECT w.CompanyId, CAST(date_trunc('month', h.WoHistoryDate) AS DATE) AS month, h.EmployeeId,
           CAST(sum(h.MinutesWorked) AS BIGINT) AS minutes
    FROM (SELECT DISTINCT * FROM wo_history) h JOIN work_orders w ON w.WorkOrderId = h.WorkOrderId
    WHERE h.EmployeeId IS NOT NULL
    GROUP BY ALL HAVING sum(h.MinutesWorked) IS NOT NULL
)
SELECT CompanyId, month, CAST(rank AS INTEGER) AS rank, EmployeeId, minutes FROM (
    SELECT *, row_number() OVER (PARTITION BY CompanyId, month ORDER BY minutes DESC, EmployeeId) AS rank
    FROM m) WHERE rank <= 5
