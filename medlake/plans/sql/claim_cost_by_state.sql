-- uses: gold_fact_claims, gold_dim_patient
SELECT p.sp_state_code, count(DISTINCT f.desynpuf_id) AS patients, count(*) AS claim_rows,
       coalesce(sum(f.payment_amount), 0.0) AS total_payment
FROM gold_fact_claims AS f
JOIN gold_dim_patient AS p ON f.patient_key = p.patient_key
WHERE f.patient_found
GROUP BY p.sp_state_code
