-- Sentinel (1900-01-01) and NULL counts per work-order date column.
SELECT 'DateCreated' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateCreated = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateCreated IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateUpdated' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateUpdated = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateUpdated IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateScheduled' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateScheduled = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateScheduled IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateDispatched' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateDispatched = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateDispatched IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateAccepted' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateAccepted = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateAccepted IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateWorkStarted' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateWorkStarted = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateWorkStarted IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateWorkCompleted' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateWorkCompleted = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateWorkCompleted IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateClosed' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateClosed = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateClosed IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateVerified' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateVerified = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateVerified IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateCancelled' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateCancelled = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateCancelled IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateEscalated1' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateEscalated1 = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateEscalated1 IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateEscalated2' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateEscalated2 = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateEscalated2 IS NULL) AS null_rows
FROM work_orders
UNION ALL
SELECT 'DateEscalated3' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE DateEscalated3 = TIMESTAMP '1900-01-01 00:00:00') AS sentinel_rows,
       count(*) FILTER (WHERE DateEscalated3 IS NULL) AS null_rows
FROM work_orders
