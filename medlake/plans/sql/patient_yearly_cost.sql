-- uses: silver_claims_unified, silver_prescriptions_clean
SELECT desynpuf_id, year, inpatient_cost, outpatient_cost, carrier_cost, rx_cost,
       inpatient_cost + outpatient_cost + carrier_cost + rx_cost AS total_cost
FROM (
    SELECT desynpuf_id, year,
           coalesce(sum(ip), 0.0) AS inpatient_cost, coalesce(sum(op), 0.0) AS outpatient_cost,
           coalesce(sum(car), 0.0) AS carrier_cost, coalesce(sum(rx), 0.0) AS rx_cost
    FROM (
        SELECT desynpuf_id, claim_year AS year,
               CASE WHEN claim_type = 'inpatient' THEN payment_amount END AS ip,
               CASE WHEN claim_type = 'outpatient' THEN payment_amount END AS op,
               CASE WHEN claim_type = 'carrier' THEN payment_amount END AS car,
               CAST(NULL AS DOUBLE) AS rx
        FROM silver_claims_unified WHERE claim_year IS NOT NULL
        UNION ALL
        SELECT desynpuf_id, prescription_year, NULL, NULL, NULL, total_cost
        FROM silver_prescriptions_clean WHERE prescription_year IS NOT NULL
    ) AS a
    GROUP BY desynpuf_id, year
) AS t
