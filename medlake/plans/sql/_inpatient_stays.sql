-- Latest version of each inpatient claim's first segment, with parsable, ordered dates.
SELECT desynpuf_id, clm_id, prvdr_num, from_dt, thru_dt, payment
FROM (
    SELECT desynpuf_id, clm_id, prvdr_num,
           CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_from_dt, '%Y%m%d') AS DATE) END AS from_dt,
           CASE WHEN regexp_full_match(clm_thru_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_thru_dt, '%Y%m%d') AS DATE) END AS thru_dt,
           CASE WHEN regexp_full_match(clm_pmt_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(clm_pmt_amt AS DOUBLE) END AS payment
    FROM (
        SELECT *, row_number() OVER (PARTITION BY clm_id, segment ORDER BY bronze_load_timestamp DESC, source_file DESC) AS rn
        FROM bronze_inpatient WHERE segment = '1'
    ) AS v
    WHERE rn = 1
) AS s
WHERE from_dt IS NOT NULL AND thru_dt IS NOT NULL AND thru_dt >= from_dt
