-- uses: silver_claims_unified
SELECT claim_year, claim_month, claim_type, count(*) AS claim_count,
       sum(payment_amount) AS total_payment, count(*) FILTER (WHERE is_high_cost) AS high_cost_count
FROM silver_claims_unified
GROUP BY claim_year, claim_month, claim_type
