-- Walk each tenant's parent chain for 2n links; the root is the smallest node
-- seen from link n on (the terminal node or cycle), depth its first arrival.
WITH RECURSIVE nxt AS (
    SELECT t.TenantId AS id,
           CASE WHEN t.TenantIdParent IS NOT NULL AND t.TenantIdParent <> t.TenantId
                     AND p.TenantId IS NOT NULL THEN t.TenantIdParent ELSE t.TenantId END AS nx
    FROM tenants t LEFT JOIN tenants p ON p.TenantId = t.TenantIdParent
), n AS (
    SELECT count(*) AS n FROM tenants
), walk(start, cur, step) AS (
    SELECT id, id, 0 FROM nxt
    UNION ALL
    SELECT w.start, x.nx, w.step + 1 FROM walk w JOIN nxt x ON x.id = w.cur
    WHERE w.step < 2 * (SELECT n FROM n)
), roots AS (
    SELECT start, min(cur) AS root_id FROM walk WHERE step >= (SELECT n FROM n) GROUP BY start
), depth AS (
    SELECT w.start, min(w.step) AS depth FROM walk w JOIN roots r ON r.start = w.start AND w.cur = r.root_id
    GROUP BY w.start
)
SELECT r.start AS TenantId, r.root_id, CAST(d.depth AS INTEGER) AS depth,
       count(*) OVER (PARTITION BY r.root_id) AS group_size
FROM roots r JOIN depth d ON d.start = r.start
