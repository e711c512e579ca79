-- uses: silver_prescriptions_clean
SELECT desynpuf_id, prescription_year, count(*) AS fills,
       coalesce(sum(total_cost), 0.0) AS total_cost, coalesce(sum(patient_pay), 0.0) AS patient_pay
FROM silver_prescriptions_clean
GROUP BY desynpuf_id, prescription_year
