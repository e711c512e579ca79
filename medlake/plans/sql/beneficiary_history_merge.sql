-- uses: silver_beneficiary_history
SELECT * FROM silver_beneficiary_history
