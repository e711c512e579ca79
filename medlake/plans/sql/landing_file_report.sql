-- uses: landing_file_listing, landing_header_check, landing_line_profile
SELECT l.file_path, l.data_type,
       len(errors) = 0 AS valid, errors, warnings, p.row_count, l.size_bytes,
       CAST(round(CAST(l.size_bytes AS DECIMAL(20, 0)) / CAST(1048576 AS DECIMAL(20, 0)), 2) AS DOUBLE) AS file_size_mb,
       l.size_bytes > 52428800 AS is_large_file
FROM landing_file_listing AS l
JOIN landing_header_check AS c ON l.file_path = c.file_path
JOIN landing_line_profile AS p ON l.file_path = p.file_path,
LATERAL (SELECT
    list_filter([
        CASE WHEN len(c.missing_columns) > 0 THEN 'missing_columns' END,
        CASE WHEN p.malformed_rows > 0 THEN 'malformed_rows' END,
        CASE WHEN p.row_count < CASE l.data_type WHEN 'beneficiary' THEN 100 WHEN 'carrier' THEN 100
                                 WHEN 'inpatient' THEN 50 WHEN 'outpatient' THEN 50 WHEN 'prescription' THEN 50 ELSE 1 END
             THEN 'too_few_rows' END,
        CASE WHEN p.blank_id_rows > 0 THEN 'blank_ids' END,
        CASE WHEN l.size_bytes = 0 THEN 'empty_file' END
    ], lambda x: x IS NOT NULL) AS errors,
    list_filter([
        CASE WHEN l.size_bytes < 1000 THEN 'small_file' END,
        CASE WHEN l.size_bytes > 52428800 THEN 'large_file' END
    ], lambda x: x IS NOT NULL) AS warnings
) AS k
