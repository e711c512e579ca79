-- uses: silver_claims_unified
SELECT claim_type, claim_duration_days, count(*) AS rows
FROM silver_claims_unified
GROUP BY claim_type, claim_duration_days
