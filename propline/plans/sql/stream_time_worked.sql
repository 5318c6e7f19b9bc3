-- Minutes worked per order as kept by the stream; a history id delivered twice counts once.
SELECT WorkOrderId, CAST(sum(MinutesWorked) AS BIGINT) AS TimeTaken
FROM (SELECT DISTINCT WoHistoryId, WorkOrderId, MinutesWorked FROM wo_history)
GROUP BY WorkOrderId
