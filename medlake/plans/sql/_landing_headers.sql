-- uses: landing_file_listing
SELECT l.file_path, l.data_type, l.size_bytes,
       coalesce(list_transform(string_split(decode(h.line), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), []) AS names
FROM landing_file_listing AS l
LEFT JOIN (SELECT file_path, line FROM landing_lines WHERE line_no = 1) AS h ON l.file_path = h.file_path
