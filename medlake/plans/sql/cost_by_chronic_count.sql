-- uses: silver_claims_unified, silver_prescriptions_clean, gold_dim_patient, gold_patient_summary, _current_with_summary
SELECT chronic_condition_count, count(*) AS patients, avg(total_healthcare_cost) AS avg_total_cost,
       avg(claim_cost) AS avg_claim_cost, avg(rx_cost) AS avg_rx_cost
FROM _current_with_summary
GROUP BY chronic_condition_count
