-- uses: landing_file_report
SELECT t.data_type,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'ERROR' WHEN r.failed > 0 THEN 'FAILED' ELSE 'PASSED' END AS validation_status,
       CAST(CASE WHEN coalesce(r.n, 0) = 0 THEN 500 WHEN r.failed > 0 THEN 400 ELSE 200 END AS INTEGER) AS status_code,
       CAST(coalesce(r.n, 0) AS BIGINT) AS files_validated, CAST(coalesce(r.failed, 0) AS BIGINT) AS failed_files
FROM (VALUES ('beneficiary'), ('inpatient'), ('outpatient'), ('carrier'), ('prescription')) AS t(data_type)
LEFT JOIN (SELECT data_type, count(*) AS n, count(*) FILTER (WHERE NOT valid) AS failed
           FROM landing_file_report GROUP BY data_type) AS r ON r.data_type = t.data_type
