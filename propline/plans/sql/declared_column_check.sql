-- NOT NULL and width violations per documented column.
SELECT 'areas' AS table_name, 'AreaId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE AreaId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'BuildingId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE BuildingId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'IsActiveArea' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsActiveArea IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'Floor' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE Floor IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(Floor AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'Suite' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE Suite IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(Suite AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'ExternalFloorCode' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ExternalFloorCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ExternalFloorCode AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'ExternalSuiteCode' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ExternalSuiteCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ExternalSuiteCode AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'areas' AS table_name, 'DateUpdatedUtc' AS column_name, 'datetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE DateUpdatedUtc IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM areas
UNION ALL
SELECT 'contacts' AS table_name, 'ContactId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'BaseTenantId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE BaseTenantId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'BaseAreaId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE BaseAreaId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsActiveContact' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsActiveContact IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsRequester' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsRequester IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsAuthorizer' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsAuthorizer IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsHost' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsHost IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsReserver' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsReserver IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsAdministrator' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsAdministrator IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsTenantAuthorizer' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsTenantAuthorizer IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'IsCOISubscribed' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsCOISubscribed IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanViewColleaguesRequests' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanViewColleaguesRequests IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanViewColleaguesReservations' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanViewColleaguesReservations IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanViewColleaguesVisits' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanViewColleaguesVisits IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanGrantColleaguesRequests' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanGrantColleaguesRequests IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanGrantColleaguesReservations' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanGrantColleaguesReservations IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanGrantColleaguesVisits' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanGrantColleaguesVisits IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'CanAccessTenantGroupProperties' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE CanAccessTenantGroupProperties IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'LocaleCode' AS column_name, 'char(5)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE LocaleCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(LocaleCode AS VARCHAR))) > 5) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'Username' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE Username IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(Username AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ExternalContactCode' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ExternalContactCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ExternalContactCode AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactTitle' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactTitle IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactTitle AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactFirstName' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactFirstName IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactFirstName AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactLastName' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactLastName IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactLastName AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactEmailAddress' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactEmailAddress IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactEmailAddress AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'AlternateEmailAddress' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE AlternateEmailAddress IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(AlternateEmailAddress AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactPhoneNumber' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactPhoneNumber IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactPhoneNumber AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactFaxNumber' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactFaxNumber AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'EmergencyPhone1' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(EmergencyPhone1 AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'EmergencyPhone2' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(EmergencyPhone2 AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'EmergencyEmail' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(EmergencyEmail AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'EmergencySms' AS column_name, 'varchar(128)' AS declared_type, count(*) AS rows,
       CAST(0 AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(EmergencySms AS VARCHAR))) > 128) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'LastLoginDate' AS column_name, 'smalldatetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE LastLoginDate IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactNotes' AS column_name, 'varchar(2048)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactNotes IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactNotes AS VARCHAR))) > 2048) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'DateUpdatedUtc' AS column_name, 'datetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE DateUpdatedUtc IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'ContactName' AS column_name, 'varchar(101)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ContactName IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ContactName AS VARCHAR))) > 101) AS BIGINT) AS width_violations
FROM contacts
UNION ALL
SELECT 'leases' AS table_name, 'LeaseId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE LeaseId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'TenantId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE TenantId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'IsActiveLease' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsActiveLease IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'DateStart' AS column_name, 'smalldatetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE DateStart IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'DateEnd' AS column_name, 'smalldatetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE DateEnd IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'ExternalLeaseCode' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ExternalLeaseCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ExternalLeaseCode AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'leases' AS table_name, 'LeaseTenantName' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE LeaseTenantName IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(LeaseTenantName AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM leases
UNION ALL
SELECT 'tenants' AS table_name, 'TenantId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE TenantId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'BasePropertyId' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE BasePropertyId IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'TenantIdParent' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE TenantIdParent IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'IsActiveTenant' AS column_name, 'int' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE IsActiveTenant IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'TenantName' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE TenantName IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(TenantName AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'ExternalTenantCode' AS column_name, 'varchar(50)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE ExternalTenantCode IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(ExternalTenantCode AS VARCHAR))) > 50) AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'Notes' AS column_name, 'varchar(2048)' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE Notes IS NULL) AS BIGINT) AS null_violations, CAST(count(*) FILTER (WHERE length(rtrim(CAST(Notes AS VARCHAR))) > 2048) AS BIGINT) AS width_violations
FROM tenants
UNION ALL
SELECT 'tenants' AS table_name, 'DateUpdatedUtc' AS column_name, 'datetime' AS declared_type, count(*) AS rows,
       CAST(count(*) FILTER (WHERE DateUpdatedUtc IS NULL) AS BIGINT) AS null_violations, CAST(0 AS BIGINT) AS width_violations
FROM tenants
