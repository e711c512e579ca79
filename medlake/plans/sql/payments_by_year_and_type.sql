-- uses: silver_claims_unified
SELECT claim_year, claim_type, count(*) AS claim_count, sum(payment_amount) AS total_payment
FROM silver_claims_unified
GROUP BY claim_year, claim_type
ORDER BY claim_year ASC NULLS LAST, claim_type ASC
