-- Data lines of every feed delivery: apostrophes to spaces, trailing white space cut,
-- quoted commas then quotes removed, split on commas.
WITH tagged AS (
    SELECT *, CASE WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommUnits') THEN 'units' WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommContacts') THEN 'contacts' WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommLeases') THEN 'leases' END AS feed FROM feed_lines
), rows AS (
    SELECT file_path, file_size, modified_at, line_no, feed, string_split(array_to_string(list_transform(string_split(regexp_replace(replace(line, '''', ' '), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '"'), lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', '') ELSE p END), ''), ',') AS fields
    FROM tagged WHERE feed IS NOT NULL AND line_no > 1 AND NOT (regexp_replace(line, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '')
)
SELECT file_path, modified_at, line_no, feed, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM rows
