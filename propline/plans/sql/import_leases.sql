-- Staging rows of the newest delivery of each CommLeases*.csv path.
WITH files AS (
    SELECT * FROM feed_lines
    WHERE starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommLeases') AND ends_with(regexp_extract(file_path, '[^/\\]*$'), '.csv')
), newest AS (
    SELECT * FROM files
    WHERE (file_path, modified_at) IN (SELECT (file_path, max(modified_at)) FROM files GROUP BY file_path)
), rows AS (
    SELECT string_split(array_to_string(list_transform(string_split(regexp_replace(replace(line, '''', ' '), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '"'), lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', '') ELSE p END), ''), ',') AS fields FROM newest WHERE line_no > 1 AND NOT (regexp_replace(line, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '')
)
SELECT coalesce(fields[1], '') AS Property_code, '' AS Floor_code, '' AS Level, coalesce(fields[2], '') AS Lease_code, coalesce(fields[3], '') AS Lease_Name, coalesce(fields[4], '') AS Customer_Code, coalesce(fields[5], '') AS Company_Name, '' AS TenantName, '' AS ExternalTenantCode, '' AS buildingid, '' AS propertyid, '' AS tenantId
FROM rows
