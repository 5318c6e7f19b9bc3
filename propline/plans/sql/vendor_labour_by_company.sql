-- Minutes and orders per company and vendor code from vendor labour events.
WITH lab AS (
    SELECT DISTINCT WoHistoryId, WorkOrderId, EmployeeId, MinutesWorked
    FROM wo_history WHERE WoHistoryEvent IN (10, 14, 136)
), rows AS (
    SELECT w.CompanyId, c.code AS VendorCode, l.MinutesWorked, l.WorkOrderId
    FROM lab l
    JOIN employees e ON e.EmployeeId = l.EmployeeId AND e.IsVendor = 1
    JOIN work_orders w ON w.WorkOrderId = l.WorkOrderId
    CROSS JOIN LATERAL (SELECT unnest(e.VendorCodes) AS code) c
    WHERE c.code IS NOT NULL
)
SELECT CompanyId, VendorCode, CAST(sum(MinutesWorked) AS BIGINT) AS minutes,
       count(DISTINCT WorkOrderId) AS orders
FROM rows GROUP BY ALL
