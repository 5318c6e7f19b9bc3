-- PM extract core: one company's PM orders scheduled since 2017 that have equipment.
WITH hist AS (
    SELECT DISTINCT WoHistoryId, WorkOrderId, MinutesWorked FROM wo_history
), worked AS (
    SELECT WorkOrderId, sum(MinutesWorked) AS minutes FROM hist GROUP BY WorkOrderId
), closing AS (
    SELECT WorkOrderId, arg_max(WoHistoryDetail, WoHistoryId) AS note
    FROM wo_history
    WHERE WoHistoryEvent = 16 AND WoHistoryDetail IS NOT NULL AND rtrim(WoHistoryDetail) <> ''
    GROUP BY WorkOrderId
)
SELECT w.WorkOrderId, w.DisplayId, w.PropertyName, w.BuildingName,
       CAST(coalesce(list_sum(list_transform(w.Tasks, lambda t: t.MinutesEstimated)), 0) AS BIGINT) AS EstTime,
       CASE WHEN len(w.Tasks) > 0 THEN CAST(len(w.Tasks) AS INTEGER) END AS NumTasks,
       CAST(coalesce(k.minutes, 0) AS BIGINT) AS ActTime,
       c.note AS ClosureNotes,
       coalesce(w.Schedule.Period, 0) AS Period,
       CASE upper(w.Schedule.PeriodType) WHEN 'D' THEN 'Day' WHEN 'W' THEN 'Week'
            WHEN 'M' THEN 'Month' ELSE '' END AS PeriodType,
       w.Equipment.IsActiveEquipment AS IsActiveEquipment
FROM work_orders w
LEFT JOIN worked k ON k.WorkOrderId = w.WorkOrderId
LEFT JOIN closing c ON c.WorkOrderId = w.WorkOrderId
WHERE w.CompanyId = 500001 AND upper(rtrim(w.WoType)) = 'PM'
  AND w.DateScheduled >= TIMESTAMP '2017-01-01 00:00:00' AND w.Equipment IS NOT NULL
