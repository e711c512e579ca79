-- uses: _claims_with_provider, gold_dim_patient, gold_dim_provider
SELECT c.desynpuf_id, c.clm_id, c.claim_type, c.clm_from_dt, c.clm_thru_dt, c.claim_year,
       c.claim_month, c.claim_duration_days, c.payment_amount, c.is_high_cost, c.prvdr_num,
       CAST(year(c.clm_from_dt) * 10000 + month(c.clm_from_dt) * 100 + day(c.clm_from_dt) AS INTEGER) AS date_key,
       p.patient_key, v.provider_key, p.patient_key IS NOT NULL AS patient_found
FROM _claims_with_provider AS c
LEFT JOIN (SELECT desynpuf_id, patient_key FROM gold_dim_patient WHERE is_current) AS p
       ON c.desynpuf_id = p.desynpuf_id
LEFT JOIN gold_dim_provider AS v ON c.prvdr_num = v.prvdr_num
