WITH events AS (SELECT DISTINCT WorkOrderId, WoHistoryId, WoHistoryEvent, WoHistoryDate FROM wo_history)
SELECT WorkOrderId, arg_max(WoHistoryId, (WoHistoryDate, WoHistoryId)) AS WoHistoryId,
       arg_max(WoHistoryEvent, (WoHistoryDate, WoHistoryId)) AS WoHistoryEvent, max(WoHistoryDate) AS WoHistoryDate,
       count(*) AS events, min(WoHistoryDate) FILTER (WoHistoryEvent = 106) AS first_dispatch
FROM events GROUP BY WorkOrderId
