-- uses: silver_diagnosis_normalized
SELECT CAST(row_number() OVER (ORDER BY claims DESC, code_a, code_b) AS INTEGER) AS rank, code_a, code_b, claims
FROM (
    SELECT a.diagnosis_code AS code_a, b.diagnosis_code AS code_b, count(*) AS claims
    FROM (SELECT DISTINCT desynpuf_id, clm_id, diagnosis_code FROM silver_diagnosis_normalized) AS a
    JOIN (SELECT DISTINCT desynpuf_id, clm_id, diagnosis_code FROM silver_diagnosis_normalized) AS b
      ON a.desynpuf_id = b.desynpuf_id AND a.clm_id = b.clm_id AND a.diagnosis_code < b.diagnosis_code
    GROUP BY 1, 2
) AS p
ORDER BY claims DESC, code_a, code_b
LIMIT 100
