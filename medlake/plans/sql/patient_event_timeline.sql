-- Latest version of every claim and drug event, numbered per patient by date.
WITH versions AS (
    SELECT 'inpatient' AS event_type, desynpuf_id, clm_id AS event_id, segment, clm_from_dt AS dt, icd9_dgns_cd_1 AS code, bronze_load_timestamp AS loaded, source_file FROM bronze_inpatient
    UNION ALL SELECT 'outpatient', desynpuf_id, clm_id, segment, clm_from_dt, icd9_dgns_cd_1, bronze_load_timestamp, source_file FROM bronze_outpatient
    UNION ALL SELECT 'carrier', desynpuf_id, clm_id, NULL, clm_from_dt, icd9_dgns_cd_1, bronze_load_timestamp, source_file FROM bronze_carrier
    UNION ALL SELECT 'prescription', desynpuf_id, pde_id, NULL, srvc_dt, prod_srvc_id, bronze_load_timestamp, source_file FROM bronze_prescription
), latest AS (
    SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE) END AS event_date
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY event_type, event_id, segment ORDER BY loaded DESC, source_file DESC) = 1
)
SELECT desynpuf_id, row_number() OVER w AS event_no, event_date, event_type, event_id, segment, code,
       CAST(date_diff('day', lag(event_date) OVER w, event_date) AS INTEGER) AS days_since_previous
FROM latest
WHERE event_date IS NOT NULL
WINDOW w AS (PARTITION BY desynpuf_id ORDER BY event_date, event_type, event_id, segment NULLS FIRST)
