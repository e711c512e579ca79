-- uses: silver_claims_unified, silver_prescriptions_clean, gold_dim_patient, gold_patient_summary, _current_with_summary
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 65 THEN 'under_65' WHEN age < 75 THEN '65_74'
            WHEN age < 85 THEN '75_84' ELSE '85_plus' END AS age_band,
       count(*) AS patients, avg(total_healthcare_cost) AS avg_total_cost,
       count(*) FILTER (WHERE is_deceased) AS deceased
FROM _current_with_summary
GROUP BY 1
