-- Staging rows of the newest delivery of each CommContacts*.csv path.
WITH files AS (
    SELECT * FROM feed_lines
    WHERE starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommContacts') AND ends_with(regexp_extract(file_path, '[^/\\]*$'), '.csv')
), newest AS (
    SELECT * FROM files
    WHERE (file_path, modified_at) IN (SELECT (file_path, max(modified_at)) FROM files GROUP BY file_path)
), rows AS (
    SELECT string_split(array_to_string(list_transform(string_split(regexp_replace(replace(line, '''', ' '), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '"'), lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', '') ELSE p END), ''), ',') AS fields FROM newest WHERE line_no > 1 AND NOT (regexp_replace(line, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '')
)
SELECT coalesce(fields[1], '') AS Record_code, coalesce(fields[2], '') AS Role_Description, coalesce(fields[3], '') AS Last_name, coalesce(fields[4], '') AS Contact_Code, coalesce(fields[5], '') AS First_Name, coalesce(fields[6], '') AS Title, coalesce(fields[7], '') AS Address_1, coalesce(fields[8], '') AS Address_2, coalesce(fields[9], '') AS Address_3, coalesce(fields[10], '') AS Address_4, coalesce(fields[11], '') AS City, coalesce(fields[12], '') AS State, coalesce(fields[13], '') AS Zip_Code, coalesce(fields[14], '') AS Country, coalesce(fields[15], '') AS PhoneNumber_1, coalesce(fields[16], '') AS Email, coalesce(fields[17], '') AS Alternate_Email, '' AS externalLeaseCode, '' AS ContactLastName, '' AS ContactExternalCode, '' AS ContactFirstName, '' AS ContactTitle, '' AS ContactPhoneNumber, '' AS ContactEmailAddress, '' AS AlternateEmailAddress, '' AS errorReason, '' AS contactid, '' AS areaid, '' AS buildingid, '' AS propertyid, '' AS tenantid, '' AS leaseid, '' AS full_address
FROM rows
