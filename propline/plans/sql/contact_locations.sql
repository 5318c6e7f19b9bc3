-- Contacts of company 500001 (active property) in areas of active buildings.
SELECT c.ContactId, t.TenantId, t.PropertyName, t.TenantName, t.ExternalTenantCode, t.IsActiveTenant,
       a.AreaId, a.BuildingId, a.BuildingName, a.ExternalBuildingCode, a.Floor, a.Suite,
       a.ExternalFloorCode, a.ExternalSuiteCode
FROM contacts c
JOIN tenants t ON t.TenantId = c.BaseTenantId AND t.CompanyId = 500001 AND t.IsActiveProperty = 1
JOIN areas a ON a.AreaId = c.BaseAreaId AND a.IsActiveBuilding = 1
