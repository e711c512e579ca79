-- uses: _claims_with_provider
SELECT desynpuf_id, clm_id, clm_from_dt, clm_thru_dt, claim_type, claim_duration_days,
       claim_year, claim_month, payment_amount, bronze_load_timestamp, is_high_cost
FROM _claims_with_provider
