-- uses: landing_file_listing, landing_header_check, landing_line_profile
SELECT l.file_path, l.data_type, 'missing_columns' AS error, unnest(c.missing_columns) AS column_name,
       CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS DOUBLE) AS found, CAST(NULL AS DOUBLE) AS required
FROM landing_file_listing AS l JOIN landing_header_check AS c USING (file_path)
UNION ALL
SELECT l.file_path, l.data_type, 'too_few_rows', NULL, NULL, p.row_count, m.required
FROM landing_file_listing AS l JOIN landing_line_profile AS p USING (file_path),
LATERAL (SELECT CASE WHEN l.data_type IN ('beneficiary', 'carrier') THEN 100 ELSE 50 END AS required) AS m
WHERE p.row_count < m.required
UNION ALL
SELECT l.file_path, l.data_type, 'blank_ids', 'DESYNPUF_ID', NULL, p.blank_id_rows * 100.0 / p.row_count, 0
FROM landing_file_listing AS l JOIN landing_line_profile AS p USING (file_path)
WHERE p.blank_id_rows > 0
UNION ALL
SELECT file_path, data_type, 'empty_file', NULL, NULL, NULL, NULL FROM landing_file_listing WHERE size_bytes = 0
UNION ALL
SELECT l.file_path, l.data_type, 'malformed_rows', NULL, b.line_no - 1, NULL, NULL
FROM landing_file_listing AS l JOIN landing_lines AS b USING (file_path)
WHERE b.line_no > 1 AND try(decode(b.line)) IS NULL
