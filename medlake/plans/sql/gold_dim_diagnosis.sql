-- uses: silver_diagnosis_normalized
SELECT diagnosis_code,
       md5(concat_ws(chr(1), 'diagnosis', coalesce(diagnosis_code, chr(0)))) AS diagnosis_key,
       count(*) AS occurrences
FROM silver_diagnosis_normalized
GROUP BY diagnosis_code
