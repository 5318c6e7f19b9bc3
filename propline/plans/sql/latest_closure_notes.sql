-- Latest non-blank note (highest history id) per order and note event.
SELECT WorkOrderId, WoHistoryEvent, max(WoHistoryId) AS WoHistoryId,
       arg_max(WoHistoryDetail, WoHistoryId) AS Detail
FROM wo_history
WHERE WoHistoryEvent IN (10, 14, 16) AND WoHistoryDetail IS NOT NULL AND rtrim(WoHistoryDetail) <> ''
GROUP BY WorkOrderId, WoHistoryEvent
