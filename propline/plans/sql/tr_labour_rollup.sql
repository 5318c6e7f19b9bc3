-- Labour per order from delay, closure and labour events of known employees,
-- each row repeated per vendor code of its employee.
WITH lab AS (
    SELECT DISTINCT WoHistoryId, WorkOrderId, EmployeeId, MinutesWorked
    FROM wo_history WHERE WoHistoryEvent IN (10, 14, 136)
), rows AS (
    SELECT l.WorkOrderId, l.EmployeeId, l.MinutesWorked, e.IsVendor, v.code
    FROM lab l
    JOIN employees e ON e.EmployeeId = l.EmployeeId
    CROSS JOIN LATERAL (
        SELECT unnest(CASE WHEN len(e.VendorCodes) > 0 THEN e.VendorCodes ELSE [NULL::VARCHAR] END) AS code
    ) v
)
SELECT WorkOrderId,
       CAST(sum(MinutesWorked) AS BIGINT) AS TimeTaken,
       CAST(count(DISTINCT EmployeeId) AS BIGINT) AS NumEmployees,
       CAST(max(IsVendor) AS INTEGER) AS IsVendor,
       arg_max(code, (upper(rtrim(code)), code)) FILTER (WHERE code IS NOT NULL) AS VendorCode
FROM rows GROUP BY WorkOrderId
