-- uses: silver_claims_unified, silver_beneficiary_history
SELECT c.desynpuf_id, c.clm_id, c.claim_type, c.clm_from_dt, c.payment_amount, b.bene_death_dt AS death_date
FROM silver_claims_unified AS c
JOIN silver_beneficiary_history AS b
  ON b.is_current AND c.desynpuf_id = b.desynpuf_id
WHERE b.bene_death_dt IS NOT NULL AND c.clm_from_dt > b.bene_death_dt
