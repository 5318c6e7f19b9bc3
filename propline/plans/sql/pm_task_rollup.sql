-- Estimated minutes and task count per order with a non-empty task list.
SELECT WorkOrderId,
       CAST(list_sum(list_transform(Tasks, lambda t: t.MinutesEstimated)) AS BIGINT) AS TimeEst,
       CAST(len(list_filter(Tasks, lambda t: t.WoTaskId IS NOT NULL)) AS BIGINT) AS NumTasks
FROM work_orders WHERE len(Tasks) > 0
