-- uses: silver_diagnosis_normalized
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, diagnosis_code ASC) AS INTEGER) AS rank,
       diagnosis_code, occurrences, claims
FROM (
    SELECT diagnosis_code, count(*) AS occurrences, count(DISTINCT (desynpuf_id, clm_id)) AS claims
    FROM silver_diagnosis_normalized
    GROUP BY diagnosis_code
) AS c
ORDER BY occurrences DESC, diagnosis_code ASC
LIMIT 20
