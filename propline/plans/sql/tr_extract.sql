-- Typed TR extract: company 500001 TR orders scheduled from 90 days before 2026-10-01, one row per
-- order x inspection x billed lease code x generated estimate date x approved estimate date.
WITH o AS (
    SELECT * FROM work_orders
    WHERE CompanyId = 500001 AND upper(rtrim(WoType)) = 'TR'
      AND DateScheduled >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 90 DAY
      AND RequestSourceDescription IS NOT NULL
), insp AS (
    SELECT o.WorkOrderId, i.InspectionId AS InspectionId, i.TemplateName AS TemplateName
    FROM o CROSS JOIN LATERAL (
        SELECT unnest(CASE WHEN len(o.Inspections) > 0 THEN o.Inspections
                           ELSE [NULL::STRUCT(InspectionId BIGINT, TemplateName VARCHAR)] END) AS i)
), billed AS (
    SELECT WorkOrderId, ExternalLeaseCode, CAST(sum(Total) AS DECIMAL(38,4)) AS TotalAmountBilled,
           max(DateExtracted) AS DateInvoiced
    FROM (SELECT DISTINCT * FROM bill_lines WHERE Kind = 'billed') GROUP BY WorkOrderId, ExternalLeaseCode
), billable AS (
    SELECT WorkOrderId, CAST(sum(Total) AS DECIMAL(38,4)) AS TotalAmountBillable
    FROM (SELECT DISTINCT * FROM bill_lines WHERE Kind = 'billable') GROUP BY WorkOrderId
), est AS (
    SELECT RequestId, CAST(sum(s.LabourAmount + s.MaterialAmount + s.MarkupAmount + s.AdminAmount)
                           AS DECIMAL(38,4)) AS TotalAmountEstimated
    FROM (SELECT RequestId, unnest(Services) AS s FROM estimates) GROUP BY RequestId
), eev AS (
    SELECT RequestId, unnest(Events) AS e FROM estimates
), g AS (
    SELECT RequestId, list(e.EstimateHistoryDate) AS d FROM eev WHERE e.EstimateHistoryEvent = 10 GROUP BY 1
), a AS (
    SELECT RequestId, list(e.EstimateHistoryDate) AS d FROM eev WHERE e.EstimateHistoryEvent = 40 GROUP BY 1
), pairs AS (
    SELECT r.RequestId, gd AS DateEstimateGenerated, ad AS DateEstimateApproved
    FROM (SELECT RequestId FROM g UNION SELECT RequestId FROM a) r
    LEFT JOIN g ON g.RequestId = r.RequestId LEFT JOIN a ON a.RequestId = r.RequestId
    CROSS JOIN LATERAL (SELECT unnest(coalesce(g.d, [NULL::TIMESTAMP])) AS gd)
    CROSS JOIN LATERAL (SELECT unnest(coalesce(a.d, [NULL::TIMESTAMP])) AS ad)
), ev AS (
    SELECT WorkOrderId,
           min(WoHistoryDate) FILTER (WHERE WoHistoryEvent = 106) AS first_dispatch,
           min(WoHistoryDate) FILTER (WHERE WoHistoryEvent = 10) AS first_delay,
           arg_max(WoHistoryDetail, WoHistoryId) FILTER (
               WHERE WoHistoryEvent = 14 AND WoHistoryDetail IS NOT NULL AND rtrim(WoHistoryDetail) <> '') AS closure,
           arg_max(WoHistoryDetail, WoHistoryId) FILTER (
               WHERE WoHistoryEvent = 10 AND WoHistoryDetail IS NOT NULL AND rtrim(WoHistoryDetail) <> '') AS delay_note
    FROM wo_history GROUP BY WorkOrderId
), lab_rows AS (
    SELECT l.WorkOrderId, l.EmployeeId, l.MinutesWorked, e.IsVendor, v.code
    FROM (SELECT DISTINCT WoHistoryId, WorkOrderId, EmployeeId, MinutesWorked
          FROM wo_history WHERE WoHistoryEvent IN (10, 14, 136)) l
    JOIN employees e ON e.EmployeeId = l.EmployeeId
    CROSS JOIN LATERAL (
        SELECT unnest(CASE WHEN len(e.VendorCodes) > 0 THEN e.VendorCodes ELSE [NULL::VARCHAR] END) AS code) v
), lab AS (
    SELECT WorkOrderId, CAST(sum(MinutesWorked) AS BIGINT) AS TimeTaken,
           count(DISTINCT EmployeeId) AS NumEmployees, CAST(max(IsVendor) AS INTEGER) AS IsVendor,
           arg_max(code, (upper(rtrim(code)), code)) FILTER (WHERE code IS NOT NULL) AS VendorCode
    FROM lab_rows GROUP BY WorkOrderId
)
SELECT o.WorkOrderId, o.PropertyName, o.BuildingName, o.ExternalBuildingCode AS BuildingCode, o.DisplayId,
       CASE WHEN o.IsProactive = 1 THEN 'Yes' ELSE 'No' END AS Proactive,
       CASE WHEN o.IsProactive = 1 THEN o.EmployeeRequestedFullName ELSE o.ContactName END AS RequestedBy,
       o.WoStatusDescription AS STATUS, o.DateUpdated AS StatusDate, o.DateScheduled AS DateDue,
       o.DateCreated AS DateOpened, ev.first_dispatch AS DateDispatched, o.DateAccepted, o.DateWorkStarted,
       p.DateEstimateGenerated, p.DateEstimateApproved, o.DateWorkCompleted AS DateCompleted, o.DateClosed,
       o.DateVerified, b.DateInvoiced, o.TenantName, o.ExternalTenantCode AS TenantID,
       o.EmployeeAssignedFullName AS AssignedTo, o.Floor, o.Suite, o.RequestTypeDescription AS RequestType,
       o.Priority, o.TradeDescription AS Trade, o.ContactName, o.ContactEmailAddress,
       o.EmployeeOwnerFullName AS OWNER, o.ScheduleId, o.WoDetail, lab.TimeTaken, b.TotalAmountBilled,
       est.TotalAmountEstimated, b.ExternalLeaseCode AS LeaseIdBilled, bb.TotalAmountBillable, o.QRSRating,
       o.QRSComment, ev.closure AS ClosureNotes, o.RequestSourceDescription AS RequestSource, o.TimeAcceptance,
       o.TimeResponse, o.TimeCompletion, lab.NumEmployees, lab.IsVendor, lab.VendorCode,
       i.TemplateName AS InspectionSchedule, o.BulletinType, i.InspectionId, o.DateEscalated1, o.DateEscalated2,
       o.DateEscalated3, ev.first_delay AS DateDelayed, ev.delay_note AS DelayComment,
       o.ExternalPropertyCode AS PropertyCode
FROM o
JOIN insp i ON i.WorkOrderId = o.WorkOrderId
LEFT JOIN billed b ON b.WorkOrderId = o.WorkOrderId
LEFT JOIN pairs p ON p.RequestId = o.RequestId
LEFT JOIN ev ON ev.WorkOrderId = o.WorkOrderId
LEFT JOIN lab ON lab.WorkOrderId = o.WorkOrderId
LEFT JOIN billable bb ON bb.WorkOrderId = o.WorkOrderId
LEFT JOIN est ON est.RequestId = o.RequestId
