-- uses: _claims_with_provider
SELECT CAST(CASE grouping(claim_year, claim_quarter, claim_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       claim_year, claim_quarter, claim_type, count(*) AS claim_count, sum(payment_amount) AS total_payment
FROM _claims_with_provider
GROUP BY ROLLUP (claim_year, claim_quarter, claim_type)
