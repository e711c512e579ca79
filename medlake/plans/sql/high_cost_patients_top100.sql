-- uses: gold_patient_summary
SELECT CAST(row_number() OVER (ORDER BY total_healthcare_cost DESC, desynpuf_id ASC) AS INTEGER) AS rank,
       desynpuf_id, claim_cost, rx_cost, total_healthcare_cost
FROM gold_patient_summary
ORDER BY total_healthcare_cost DESC, desynpuf_id ASC
LIMIT 100
