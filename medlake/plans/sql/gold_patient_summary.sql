-- uses: silver_claims_unified, silver_prescriptions_clean, gold_dim_patient
SELECT p.patient_key, p.desynpuf_id,
       coalesce(c.n, 0) AS claim_count, coalesce(c.cost, 0.0) AS claim_cost,
       coalesce(r.n, 0) AS rx_count, coalesce(r.cost, 0.0) AS rx_cost,
       coalesce(c.cost, 0.0) + coalesce(r.cost, 0.0) AS total_healthcare_cost
FROM (SELECT patient_key, desynpuf_id FROM gold_dim_patient WHERE is_current) AS p
LEFT JOIN (SELECT desynpuf_id, count(*) AS n, sum(payment_amount) AS cost
           FROM silver_claims_unified GROUP BY desynpuf_id) AS c ON p.desynpuf_id = c.desynpuf_id
LEFT JOIN (SELECT desynpuf_id, count(*) AS n, sum(total_cost) AS cost
           FROM silver_prescriptions_clean GROUP BY desynpuf_id) AS r ON p.desynpuf_id = r.desynpuf_id
