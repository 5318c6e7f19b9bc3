-- Active leases ending in [2026-10-01, +180 days), whole days left.
SELECT l.LeaseId, l.TenantId, t.TenantName, l.ExternalLeaseCode, l.DateEnd,
       CAST(floor(epoch(l.DateEnd - TIMESTAMP '2026-10-01 00:00:00') / 86400) AS INTEGER) AS days_left
FROM leases l LEFT JOIN tenants t ON t.TenantId = l.TenantId
WHERE l.IsActiveLease = 1 AND l.DateEnd >= TIMESTAMP '2026-10-01 00:00:00'
  AND l.DateEnd < TIMESTAMP '2026-10-01 00:00:00' + INTERVAL 180 DAY
