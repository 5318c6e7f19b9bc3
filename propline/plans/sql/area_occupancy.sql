-- Active areas, leased active areas and their share per building at 2026-10-01.
WITH leased AS (
    SELECT DISTINCT lk.AreaId AS AreaId
    FROM (SELECT unnest(AreaLinks) AS lk FROM leases
          WHERE IsActiveLease = 1 AND DateStart <= TIMESTAMP '2026-10-01 00:00:00'
            AND DateEnd >= TIMESTAMP '2026-10-01 00:00:00')
    WHERE lk.IsActiveTenantAreaLease = 1
)
SELECT BuildingId, count(*) FILTER (WHERE IsActiveArea = 1) AS active_areas,
       count(*) FILTER (WHERE IsActiveArea = 1 AND AreaId IN (SELECT AreaId FROM leased)) AS leased_areas,
       CASE WHEN count(*) FILTER (WHERE IsActiveArea = 1) > 0 THEN
            (count(*) FILTER (WHERE IsActiveArea = 1 AND AreaId IN (SELECT AreaId FROM leased)))::DOUBLE
            / count(*) FILTER (WHERE IsActiveArea = 1) END AS occupancy
FROM areas GROUP BY BuildingId
