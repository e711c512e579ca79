-- uses: gold_fact_claims, gold_fact_prescriptions, gold_dim_patient, gold_dim_provider, gold_dim_date
SELECT relationship, row_count, null_keys, orphan_keys, orphan_keys = 0 AS passed
FROM (
    SELECT 'fact_claims.patient_key' AS relationship, count(*) AS row_count,
           count(*) FILTER (WHERE f.patient_key IS NULL) AS null_keys,
           count(*) FILTER (WHERE f.patient_key IS NOT NULL AND f.patient_key NOT IN (SELECT patient_key FROM gold_dim_patient)) AS orphan_keys
    FROM gold_fact_claims AS f
    UNION ALL
    SELECT 'fact_claims.provider_key', count(*),
           count(*) FILTER (WHERE provider_key IS NULL),
           count(*) FILTER (WHERE provider_key IS NOT NULL AND provider_key NOT IN (SELECT provider_key FROM gold_dim_provider))
    FROM gold_fact_claims
    UNION ALL
    SELECT 'fact_claims.date_key', count(*),
           count(*) FILTER (WHERE date_key IS NULL),
           count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM gold_dim_date))
    FROM gold_fact_claims
    UNION ALL
    SELECT 'fact_prescriptions.patient_key', count(*),
           count(*) FILTER (WHERE patient_key IS NULL),
           count(*) FILTER (WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM gold_dim_patient))
    FROM gold_fact_prescriptions
    UNION ALL
    SELECT 'fact_prescriptions.date_key', count(*),
           count(*) FILTER (WHERE date_key IS NULL),
           count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM gold_dim_date))
    FROM gold_fact_prescriptions
) AS r
