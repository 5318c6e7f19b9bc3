-- Lines of the published PM extract file: header, then one comma-joined line per order
-- (text quoted without escaping and scrubbed, not-set dates blank, NULL printed as nothing).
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
SELECT 'PropertyName,BuildingName,BuildingCode,DisplayId,STATUS,StatusDate,DateOpened,DateDue,DateDispatched,DateCompleted,AssignedTo,Floor,Suite,OnDemand,System,Equipment,Priority,ScheduleId,WOTitle,SchedTitle,Trade,EstTime,ActTime,ClosureNotes,NotifySupervisor,MissingValues,DateCancelled,IsAutoCancelled,Period,PeriodType,IsActiveEquipment,NumTasks,EquipmentId,PropertyCode' AS value
UNION ALL
SELECT coalesce(CAST('"' || w.PropertyName || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || w.BuildingName || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || w.ExternalBuildingCode || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || w.DisplayId || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || w.WoStatusDescription || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateUpdated = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateUpdated, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateCreated = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateCreated, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateScheduled = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateScheduled, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateDispatched = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateDispatched, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateWorkCompleted = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateWorkCompleted, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.EmployeeAssignedFullName, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.Floor, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.Suite, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.IsOnDemand AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.EquipmentClassDescription, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.EquipmentDescription, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.Priority AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.ScheduleId AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(w.WoDescription, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(coalesce(w.Schedule.ScheduleDescription, ''), '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.TradeDescription AS VARCHAR), '') || ',' ||
       coalesce(CAST(coalesce(list_sum(list_transform(w.Tasks, lambda t: t.MinutesEstimated)), 0) AS VARCHAR), '') || ',' ||
       coalesce(CAST(coalesce(k.minutes, 0) AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || substring(translate(replace(c.note, '"', ''''''), chr(10) || chr(13) || chr(9), '   '), 1, 250) || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.IsCallAttention AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.IsMissingValues AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN w.DateCancelled = TIMESTAMP '1900-01-01 00:00:00' THEN '' ELSE strftime(w.DateCancelled, '%Y-%m-%d %H:%M:%S') END AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.IsAutoCancelled AS VARCHAR), '') || ',' ||
       coalesce(CAST(coalesce(w.Schedule.Period, 0) AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE upper(w.Schedule.PeriodType) WHEN 'D' THEN 'Day' WHEN 'W' THEN 'Week' WHEN 'M' THEN 'Month' ELSE '' END AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.Equipment.IsActiveEquipment AS VARCHAR), '') || ',' ||
       coalesce(CAST(CASE WHEN len(w.Tasks) > 0 THEN len(w.Tasks) END AS VARCHAR), '') || ',' ||
       coalesce(CAST(w.EquipmentId AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || w.ExternalPropertyCode || '"' AS VARCHAR), '') AS value
FROM work_orders w
LEFT JOIN worked k ON k.WorkOrderId = w.WorkOrderId
LEFT JOIN closing c ON c.WorkOrderId = w.WorkOrderId
WHERE w.CompanyId = 500001 AND upper(rtrim(w.WoType)) = 'PM'
  AND w.DateScheduled >= TIMESTAMP '2017-01-01 00:00:00' AND w.Equipment IS NOT NULL
