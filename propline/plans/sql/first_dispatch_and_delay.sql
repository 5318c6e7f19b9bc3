-- Earliest dispatch (106) and delay (10) time per order.
SELECT WorkOrderId,
       min(WoHistoryDate) FILTER (WHERE WoHistoryEvent = 106) AS DateDispatched,
       min(WoHistoryDate) FILTER (WHERE WoHistoryEvent = 10) AS DateDelayed
FROM wo_history WHERE WoHistoryEvent IN (106, 10)
GROUP BY WorkOrderId
