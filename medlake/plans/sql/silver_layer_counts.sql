-- uses: silver_diagnosis_normalized, silver_procedure_normalized
SELECT * FROM (VALUES
    ('bronze_beneficiary', 'bronze', (SELECT count(*) FROM bronze_beneficiary)),
    ('bronze_inpatient', 'bronze', (SELECT count(*) FROM bronze_inpatient)),
    ('bronze_outpatient', 'bronze', (SELECT count(*) FROM bronze_outpatient)),
    ('bronze_carrier', 'bronze', (SELECT count(*) FROM bronze_carrier)),
    ('bronze_prescription', 'bronze', (SELECT count(*) FROM bronze_prescription)),
    ('beneficiary_clean', 'silver', (SELECT count(*) FROM bronze_beneficiary)),
    ('claims_unified', 'silver', (SELECT (SELECT count(*) FROM bronze_inpatient) + (SELECT count(*) FROM bronze_outpatient) + (SELECT count(*) FROM bronze_carrier))),
    ('prescriptions_clean', 'silver', (SELECT count(*) FROM bronze_prescription)),
    ('diagnosis_normalized', 'silver', (SELECT count(*) FROM silver_diagnosis_normalized)),
    ('procedure_normalized', 'silver', (SELECT count(*) FROM silver_procedure_normalized))
) AS t(table_name, layer, row_count)
