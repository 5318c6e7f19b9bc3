-- Pairs of successive events of an order, per company.
WITH events AS (
  SELECT DISTINCT h.WorkOrderId, CompanyId, WoHistoryId, WoHistoryEvent, WoHistoryDate
  FROM wo_history h JOIN work_orders USING (WorkOrderId)
), pairs AS (
  SELECT CompanyId, WoHistoryEvent AS from_event, lead(WoHistoryEvent) OVER w AS to_event,
         epoch_us(lead(WoHistoryDate) OVER w) - epoch_us(WoHistoryDate) AS us
  FROM events WINDOW w AS (PARTITION BY WorkOrderId ORDER BY WoHistoryDate, WoHistoryId)
)
SELECT CompanyId, from_event, to_event, count(*) AS transitions, CAST(sum(us) AS DOUBLE) / (count(*) * 3.6e9) AS mean_hours
FROM pairs WHERE us IS NOT NULL GROUP BY ALL
