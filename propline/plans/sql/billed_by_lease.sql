-- Amount billed and last extraction date per order and exact lease code.
SELECT WorkOrderId, ExternalLeaseCode,
       CAST(sum(Total) AS DECIMAL(38,4)) AS TotalAmountBilled,
       max(DateExtracted) AS DateInvoiced
FROM (SELECT DISTINCT * FROM bill_lines WHERE Kind = 'billed')
GROUP BY WorkOrderId, ExternalLeaseCode
