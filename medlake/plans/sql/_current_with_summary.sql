-- uses: gold_dim_patient, gold_patient_summary
SELECT p.*, s.claim_count, s.claim_cost, s.rx_count, s.rx_cost, s.total_healthcare_cost
FROM gold_dim_patient AS p JOIN gold_patient_summary AS s ON p.patient_key = s.patient_key
WHERE p.is_current
