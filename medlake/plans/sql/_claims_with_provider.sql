-- The three claim tables standardised and stacked, repeats kept, with the provider number.
SELECT desynpuf_id, clm_id, clm_from_dt, clm_thru_dt, claim_type,
       CAST(date_diff('day', clm_from_dt, clm_thru_dt) + 1 AS INTEGER) AS claim_duration_days,
       CAST(year(clm_from_dt) AS INTEGER) AS claim_year,
       CAST(month(clm_from_dt) AS INTEGER) AS claim_month,
       CAST(quarter(clm_from_dt) AS INTEGER) AS claim_quarter,
       payment_amount, bronze_load_timestamp,
       coalesce(payment_amount > 10000, false) AS is_high_cost,
       prvdr_num
FROM (
    SELECT desynpuf_id, clm_id,
           CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_from_dt, '%Y%m%d') AS DATE) END AS clm_from_dt,
           CASE WHEN regexp_full_match(clm_thru_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_thru_dt, '%Y%m%d') AS DATE) END AS clm_thru_dt,
           'inpatient' AS claim_type,
           CASE WHEN regexp_full_match(clm_pmt_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(clm_pmt_amt AS DOUBLE) END AS payment_amount,
           bronze_load_timestamp, prvdr_num
    FROM bronze_inpatient
    UNION ALL
    SELECT desynpuf_id, clm_id,
           CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_from_dt, '%Y%m%d') AS DATE) END,
           CASE WHEN regexp_full_match(clm_thru_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_thru_dt, '%Y%m%d') AS DATE) END,
           'outpatient',
           CASE WHEN regexp_full_match(clm_pmt_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(clm_pmt_amt AS DOUBLE) END,
           bronze_load_timestamp, prvdr_num
    FROM bronze_outpatient
    UNION ALL
    SELECT desynpuf_id, clm_id,
           CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_from_dt, '%Y%m%d') AS DATE) END,
           CASE WHEN regexp_full_match(clm_thru_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_thru_dt, '%Y%m%d') AS DATE) END,
           'carrier',
           CAST(0.0 AS DOUBLE),
           bronze_load_timestamp, CAST(NULL AS VARCHAR)
    FROM bronze_carrier
) AS c
