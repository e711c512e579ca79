-- uses: landing_file_report
SELECT data_type, count(*) AS failed_files,
       list(file_path ORDER BY file_path) FILTER (WHERE r <= 5) AS shown_files,
       list(array_to_string(errors[1:3], '; ') ORDER BY file_path) FILTER (WHERE r <= 5) AS shown_errors,
       count(*) - count(*) FILTER (WHERE r <= 5) AS omitted_files
FROM (
    SELECT *, row_number() OVER (PARTITION BY data_type ORDER BY file_path) AS r
    FROM landing_file_report WHERE NOT valid
) AS f
GROUP BY data_type
