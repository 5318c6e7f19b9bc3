-- Per feed delivery: data, blank, short and over-long rows.
WITH tagged AS (
    SELECT *, CASE WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommUnits') THEN 'units' WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommContacts') THEN 'contacts' WHEN starts_with(regexp_extract(file_path, '[^/\\]*$'), 'CommLeases') THEN 'leases' END AS feed FROM feed_lines
), t AS (
    SELECT *, line_no > 1 AND (regexp_replace(line, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '') AS is_blank, line_no > 1 AND NOT (regexp_replace(line, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '') AS is_data,
           len(string_split(array_to_string(list_transform(string_split(regexp_replace(replace(line, '''', ' '), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '"'), lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', '') ELSE p END), ''), ',')) AS n, CASE feed WHEN 'units' THEN 5 WHEN 'contacts' THEN 17 WHEN 'leases' THEN 5 END AS declared
    FROM tagged WHERE feed IS NOT NULL
)
SELECT file_path, modified_at, feed, max(file_size) AS file_size,
       count(*) FILTER (WHERE is_data) AS data_rows, count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE is_data AND n < declared) AS short_rows,
       count(*) FILTER (WHERE is_data AND n > declared) AS extra_rows
FROM t GROUP BY file_path, modified_at, feed
