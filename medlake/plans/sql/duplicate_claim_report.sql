-- Claim keys held by two or more rows, with distinct contents and files.
SELECT claim_type, clm_id, segment, count(*) AS row_count,
       count(DISTINCT content) AS versions, count(DISTINCT source_file) AS files
FROM (
    SELECT 'inpatient' AS claim_type, clm_id, segment, source_file,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (bronze_load_timestamp, bronze_load_date, source_file)))) AS content
    FROM bronze_inpatient
    UNION ALL
    SELECT 'outpatient', clm_id, segment, source_file,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (bronze_load_timestamp, bronze_load_date, source_file))))
    FROM bronze_outpatient
    UNION ALL
    SELECT 'carrier', clm_id, CAST(NULL AS VARCHAR), source_file,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (bronze_load_timestamp, bronze_load_date, source_file))))
    FROM bronze_carrier
) AS k
GROUP BY claim_type, clm_id, segment
HAVING count(*) >= 2
