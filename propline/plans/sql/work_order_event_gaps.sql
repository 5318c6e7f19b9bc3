-- Events, first / last time and longest gap between consecutive events per order.
WITH h AS (
    SELECT DISTINCT WoHistoryId, WorkOrderId, WoHistoryDate FROM wo_history
), g AS (
    SELECT WorkOrderId, WoHistoryDate,
           epoch(WoHistoryDate) - epoch(lag(WoHistoryDate) OVER (PARTITION BY WorkOrderId
                                                                ORDER BY WoHistoryDate)) AS gap
    FROM h
)
SELECT WorkOrderId, count(*) AS events, min(WoHistoryDate) AS first_event,
       max(WoHistoryDate) AS last_event, CAST(floor(max(gap)) AS BIGINT) AS max_gap_seconds
FROM g GROUP BY WorkOrderId
