-- uses: silver_prescriptions_clean
SELECT prod_srvc_id, count(*) AS fills, count(DISTINCT desynpuf_id) AS patients,
       coalesce(sum(total_cost), 0.0) AS total_cost, avg(cost_per_day) AS avg_cost_per_day
FROM silver_prescriptions_clean
WHERE prod_srvc_id IS NOT NULL
GROUP BY prod_srvc_id
