-- Per claim type and service year: rows, rows loaded over a year after the service ended, largest lag.
SELECT claim_type, CAST(year(e) AS INTEGER) AS service_year, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', e, bronze_load_date) > 365) AS late_rows,
       CAST(max(date_diff('day', e, bronze_load_date)) AS INTEGER) AS max_lag_days
FROM (
    SELECT claim_type, CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS e, bronze_load_date
    FROM (
        SELECT 'inpatient' AS claim_type, clm_thru_dt AS d, bronze_load_date FROM bronze_inpatient
        UNION ALL SELECT 'outpatient', clm_thru_dt, bronze_load_date FROM bronze_outpatient
        UNION ALL SELECT 'carrier', clm_thru_dt, bronze_load_date FROM bronze_carrier
        UNION ALL SELECT 'prescription', srvc_dt, bronze_load_date FROM bronze_prescription
    ) AS u
) AS p
WHERE e IS NOT NULL
GROUP BY claim_type, year(e)
