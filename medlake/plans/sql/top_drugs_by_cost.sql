-- uses: silver_prescriptions_clean, drug_cost_by_product
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, prod_srvc_id ASC) AS INTEGER) AS rank,
       prod_srvc_id, fills, patients, total_cost
FROM drug_cost_by_product
ORDER BY total_cost DESC, prod_srvc_id ASC
LIMIT 25
