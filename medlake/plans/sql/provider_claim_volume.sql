-- uses: _provider_rows
SELECT prvdr_num, count(*) AS claim_rows, count(DISTINCT clm_id) AS distinct_claims,
       count(DISTINCT desynpuf_id) AS patients, coalesce(sum(pay), 0.0) AS total_payment
FROM _provider_rows
GROUP BY prvdr_num
