-- Greatest lease code per area (case and trailing spaces ignored, exact text breaks ties)
-- among links of active leases ending on/after 2026-10-01 to active tenants of company 500001.
WITH cand AS (
    SELECT lk.AreaId AS AreaId, l.ExternalLeaseCode AS code
    FROM (SELECT ExternalLeaseCode, unnest(AreaLinks) AS lk FROM leases
          WHERE IsActiveLease = 1 AND DateEnd >= TIMESTAMP '2026-10-01 00:00:00') l
    JOIN tenants t ON t.TenantId = l.lk.TenantId AND t.CompanyId = 500001 AND t.IsActiveTenant = 1
)
SELECT AreaId, arg_max(code, (upper(rtrim(code)), code)) AS LeaseCode FROM cand GROUP BY AreaId
