-- Lines of the published contact extract: header, then distinct rendered rows of company 500001's
-- contacts in active properties and buildings, with the current lease code of their area.
WITH lc AS (
    SELECT l.lk.AreaId AS AreaId, arg_max(l.ExternalLeaseCode, (upper(rtrim(l.ExternalLeaseCode)), l.ExternalLeaseCode)) AS LeaseCode
    FROM (SELECT ExternalLeaseCode, unnest(AreaLinks) AS lk FROM leases
          WHERE IsActiveLease = 1 AND DateEnd >= TIMESTAMP '2026-10-01 00:00:00') l
    JOIN tenants tt ON tt.TenantId = l.lk.TenantId AND tt.CompanyId = 500001 AND tt.IsActiveTenant = 1
    GROUP BY 1
)
SELECT 'PropertyName,BuildingName,PropertyId,TenantName,TenantId,IsActiveTenant,ContactName,ContactTitle,ContactId_1,IsActiveContact,Username,Updated,Floor,Suite,LeaseCode,FloorCode,SuiteCode,LocaleCode,LastLoginDate,EmailAddress,AlternateEmailAddress,PhoneNumber,FaxNumber,PrimaryEmergencyPhone,SecondaryEmergencyPhone,EmergencyEmail,EmergencySMS,Notes,IsRequester,IsAuthorizer,IsHost,IsReserver,IsAdministrator,IsTenantAuthorizer,IsCOISubscribed,CanViewColleaguesRequests,CanViewColleaguesReservations,CanViewColleaguesVisits,CanGrantColleaguesRequests,CanGrantColleaguesReservations,CanGrantColleaguesVisits,CanAccessTenantGroupProperties,ContactFirstName,ContactLastName' AS value
UNION ALL
SELECT DISTINCT coalesce(CAST('"' || t.PropertyName || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || a.BuildingName || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || a.ExternalBuildingCode || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || t.TenantName || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || t.ExternalTenantCode || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(t.IsActiveTenant AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(c.ContactName, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(c.ContactTitle, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(c.ExternalContactCode, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsActiveContact AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(c.Username, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(CAST(CAST(c.DateUpdatedUtc AS DATE) AS VARCHAR) AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(a.Floor, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || translate(replace(a.Suite, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || coalesce(lc.LeaseCode, '') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || coalesce(a.ExternalFloorCode, '') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || coalesce(a.ExternalSuiteCode, '') || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.LocaleCode || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(CAST(CAST(c.LastLoginDate AS DATE) AS VARCHAR) AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.ContactEmailAddress || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.AlternateEmailAddress || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.ContactPhoneNumber || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.ContactFaxNumber || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.EmergencyPhone1 || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.EmergencyPhone2 || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.EmergencyEmail || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || c.EmergencySms || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST('"' || substring(translate(replace(c.ContactNotes, '"', ''''''), chr(10) || chr(13) || chr(9), '   '), 1, 250) || '"' AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsRequester AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsAuthorizer AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsHost AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsReserver AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsAdministrator AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsTenantAuthorizer AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.IsCOISubscribed AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanViewColleaguesRequests AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanViewColleaguesReservations AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanViewColleaguesVisits AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanGrantColleaguesRequests AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanGrantColleaguesReservations AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanGrantColleaguesVisits AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.CanAccessTenantGroupProperties AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.ContactFirstName AS VARCHAR), '') || ',' ||
       coalesce(CAST(c.ContactLastName AS VARCHAR), '') AS value
FROM contacts c
JOIN tenants t ON t.TenantId = c.BaseTenantId AND t.CompanyId = 500001 AND t.IsActiveProperty = 1
JOIN areas a ON a.AreaId = c.BaseAreaId AND a.IsActiveBuilding = 1
LEFT JOIN lc ON lc.AreaId = a.AreaId
