-- TR extract rows per order: inspections x billed lease groups x generated x approved events.
WITH o AS (
    SELECT WorkOrderId, RequestId, Inspections FROM work_orders
    WHERE CompanyId = 500001 AND upper(rtrim(WoType)) = 'TR'
      AND DateScheduled >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 90 DAY
      AND RequestSourceDescription IS NOT NULL
), lg AS (
    SELECT WorkOrderId, count(*) AS n
    FROM (SELECT DISTINCT WorkOrderId, ExternalLeaseCode FROM bill_lines WHERE Kind = 'billed')
    GROUP BY WorkOrderId
), ev AS (
    SELECT RequestId,
           count(*) FILTER (WHERE e.EstimateHistoryEvent = 10) AS generated,
           count(*) FILTER (WHERE e.EstimateHistoryEvent = 40) AS approved
    FROM (SELECT RequestId, unnest(Events) AS e FROM estimates) GROUP BY RequestId
)
SELECT o.WorkOrderId,
       CAST(CASE WHEN len(o.Inspections) > 0 THEN len(o.Inspections) ELSE 1 END AS BIGINT) AS inspection_rows,
       CAST(coalesce(lg.n, 1) AS BIGINT) AS lease_groups,
       CAST(coalesce(ev.generated, 0) AS BIGINT) AS generated,
       CAST(coalesce(ev.approved, 0) AS BIGINT) AS approved,
       CAST((CASE WHEN len(o.Inspections) > 0 THEN len(o.Inspections) ELSE 1 END) * coalesce(lg.n, 1)
            * greatest(coalesce(ev.generated, 0), 1) * greatest(coalesce(ev.approved, 0), 1) AS BIGINT)
           AS extract_rows
FROM o LEFT JOIN lg ON lg.WorkOrderId = o.WorkOrderId LEFT JOIN ev ON ev.RequestId = o.RequestId
