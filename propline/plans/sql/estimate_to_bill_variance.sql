-- Estimated, billed and billable amounts per TR order.
WITH est AS (
    SELECT RequestId, sum(s.LabourAmount + s.MaterialAmount + s.MarkupAmount + s.AdminAmount) AS v
    FROM (SELECT RequestId, unnest(Services) AS s FROM estimates) GROUP BY RequestId
), b AS (
    SELECT WorkOrderId, sum(Total) FILTER (WHERE Kind = 'billed') AS billed,
           sum(Total) FILTER (WHERE Kind = 'billable') AS billable
    FROM (SELECT DISTINCT * FROM bill_lines) GROUP BY WorkOrderId
)
SELECT w.WorkOrderId, CAST(est.v AS DECIMAL(38,4)) AS Estimated, CAST(b.billed AS DECIMAL(38,4)) AS Billed,
       CAST(b.billable AS DECIMAL(38,4)) AS Billable, CAST(b.billed - est.v AS DECIMAL(38,4)) AS Variance
FROM work_orders w
LEFT JOIN est ON est.RequestId = w.RequestId
LEFT JOIN b ON b.WorkOrderId = w.WorkOrderId
WHERE upper(rtrim(w.WoType)) = 'TR'
