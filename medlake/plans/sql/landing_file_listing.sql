-- Landed objects whose name ends in '.csv' (case-sensitive), with their byte size.
SELECT f.file_path, f.data_type, CAST(coalesce(s.size_bytes, 0) AS BIGINT) AS size_bytes
FROM landing_files AS f
LEFT JOIN (SELECT file_path, sum(octet_length(line) + 1) AS size_bytes FROM landing_lines GROUP BY file_path) AS s
       ON f.file_path = s.file_path
WHERE ends_with(f.file_path, '.csv')
