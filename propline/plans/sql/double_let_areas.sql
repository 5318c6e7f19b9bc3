-- Pairs of active leases that cover an area at the same time.
WITH let AS (
  SELECT DISTINCT LeaseId, TenantId, DateStart, DateEnd, l.AreaId AS AreaId
  FROM (SELECT *, unnest(AreaLinks) AS l FROM leases WHERE IsActiveLease = 1)
  WHERE l.IsActiveTenantAreaLease = 1 AND l.AreaId IS NOT NULL
)
SELECT a.AreaId, a.LeaseId AS LeaseId1, b.LeaseId AS LeaseId2, greatest(a.DateStart, b.DateStart) AS overlap_start,
       least(a.DateEnd, b.DateEnd) AS overlap_end, a.TenantId IS NOT DISTINCT FROM b.TenantId AS same_tenant
FROM let a JOIN let b ON a.AreaId = b.AreaId AND a.LeaseId < b.LeaseId
WHERE greatest(a.DateStart, b.DateStart) < least(a.DateEnd, b.DateEnd)
