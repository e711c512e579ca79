-- Per performing physician: carrier rows, distinct patients, line payment.
SELECT prf_physn_npi, count(*) AS claim_rows, count(DISTINCT desynpuf_id) AS patients,
       coalesce(sum(CASE WHEN regexp_full_match(line_nch_pmt_amt_1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(line_nch_pmt_amt_1 AS DOUBLE) END), 0.0) AS total_line_payment
FROM bronze_carrier
WHERE prf_physn_npi IS NOT NULL
GROUP BY prf_physn_npi
