-- TR orders, dispatched orders and mean minutes to first dispatch per company and property.
WITH fd AS (
    SELECT WorkOrderId, min(WoHistoryDate) AS d FROM wo_history WHERE WoHistoryEvent = 106 GROUP BY 1
)
SELECT w.CompanyId, w.ExternalPropertyCode, count(*) AS tr_orders, count(fd.d) AS dispatched,
       avg(epoch_us(fd.d) - epoch_us(w.DateCreated)) / 60e6 AS avg_minutes_to_dispatch
FROM work_orders w LEFT JOIN fd ON fd.WorkOrderId = w.WorkOrderId
WHERE upper(rtrim(w.WoType)) = 'TR'
GROUP BY ALL
