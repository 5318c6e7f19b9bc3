-- Billable service amount per order.
SELECT WorkOrderId, CAST(sum(Total) AS DECIMAL(38,4)) AS TotalAmountBillable
FROM (SELECT DISTINCT * FROM bill_lines WHERE Kind = 'billable')
GROUP BY WorkOrderId
