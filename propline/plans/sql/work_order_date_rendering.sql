-- Order dates as yyyy-MM-dd HH:mm:ss text, the 1900-01-01 sentinel as ''.
SELECT WorkOrderId,
       CASE WHEN DateCreated = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateCreated, '%Y-%m-%d %H:%M:%S') END AS DateOpened,
       CASE WHEN DateScheduled = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateScheduled, '%Y-%m-%d %H:%M:%S') END AS DateDue,
       CASE WHEN DateDispatched = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateDispatched, '%Y-%m-%d %H:%M:%S') END AS DateDispatched,
       CASE WHEN DateWorkCompleted = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateWorkCompleted, '%Y-%m-%d %H:%M:%S') END AS DateCompleted,
       CASE WHEN DateCancelled = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateCancelled, '%Y-%m-%d %H:%M:%S') END AS DateCancelled,
       CASE WHEN DateUpdated = TIMESTAMP '1900-01-01' THEN '' ELSE strftime(DateUpdated, '%Y-%m-%d %H:%M:%S') END AS StatusDate
FROM work_orders
