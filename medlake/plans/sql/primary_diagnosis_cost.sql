-- Inpatient rows and payment per first-slot diagnosis code.
SELECT icd9_dgns_cd_1 AS diagnosis_code, count(*) AS claim_rows,
       coalesce(sum(pay), 0.0) AS total_payment, avg(pay) AS avg_payment
FROM (
    SELECT icd9_dgns_cd_1,
           CASE WHEN regexp_full_match(clm_pmt_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(clm_pmt_amt AS DOUBLE) END AS pay
    FROM bronze_inpatient
    WHERE icd9_dgns_cd_1 IS NOT NULL AND icd9_dgns_cd_1 <> ''
) AS r
GROUP BY icd9_dgns_cd_1
