-- uses: gold_dim_patient, gold_patient_summary
SELECT p.gender, count(*) AS patient_count, avg(s.total_healthcare_cost) AS avg_cost
FROM gold_dim_patient AS p JOIN gold_patient_summary AS s ON p.patient_key = s.patient_key
WHERE p.is_current
GROUP BY p.gender
