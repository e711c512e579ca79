-- uses: silver_claims_unified, silver_prescriptions_clean
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       count(DISTINCT desynpuf_id) AS active_patients,
       count(DISTINCT desynpuf_id) FILTER (WHERE src = 'c') AS claim_patients,
       count(DISTINCT desynpuf_id) FILTER (WHERE src = 'r') AS rx_patients
FROM (
    SELECT year(clm_from_dt) AS year, month(clm_from_dt) AS month, desynpuf_id, 'c' AS src
    FROM silver_claims_unified WHERE clm_from_dt IS NOT NULL
    UNION ALL
    SELECT year(srvc_dt), month(srvc_dt), desynpuf_id, 'r'
    FROM silver_prescriptions_clean WHERE srvc_dt IS NOT NULL
) AS a
GROUP BY year, month
