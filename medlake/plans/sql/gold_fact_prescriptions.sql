-- uses: silver_prescriptions_clean, gold_dim_patient
SELECT r.desynpuf_id, r.pde_id, r.srvc_dt, r.prod_srvc_id, r.qty_dispensed, r.days_supply,
       r.total_cost, r.patient_pay, r.cost_per_day, r.prescription_year, r.prescription_month,
       CAST(year(r.srvc_dt) * 10000 + month(r.srvc_dt) * 100 + day(r.srvc_dt) AS INTEGER) AS date_key,
       p.patient_key, p.patient_key IS NOT NULL AS patient_found
FROM silver_prescriptions_clean AS r
LEFT JOIN (SELECT desynpuf_id, patient_key FROM gold_dim_patient WHERE is_current) AS p
       ON r.desynpuf_id = p.desynpuf_id
