-- uses: _provider_rows, provider_claim_volume
SELECT CAST(row_number() OVER (ORDER BY total_payment DESC, prvdr_num ASC) AS INTEGER) AS rank,
       prvdr_num, claim_rows, patients, total_payment
FROM provider_claim_volume
ORDER BY total_payment DESC, prvdr_num ASC
LIMIT 10
