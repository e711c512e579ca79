-- uses: gold_fact_claims, gold_dim_patient
WITH monthly AS (
    SELECT p.sp_state_code, CAST(year(f.clm_from_dt) AS INTEGER) AS year, CAST(month(f.clm_from_dt) AS INTEGER) AS month,
           coalesce(sum(f.payment_amount), 0.0) AS total_payment
    FROM gold_fact_claims AS f
    JOIN gold_dim_patient AS p ON f.patient_key = p.patient_key
    WHERE f.clm_from_dt IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT m.*, b.total_payment AS previous_payment, round(m.total_payment - b.total_payment, 2) AS payment_change
    FROM monthly AS m
    LEFT JOIN monthly AS b ON m.sp_state_code IS NOT DISTINCT FROM b.sp_state_code
                          AND m.year * 12 + m.month = b.year * 12 + b.month + 1
)
SELECT *, CASE WHEN previous_payment > 0 THEN payment_change / previous_payment END AS change_ratio,
       coalesce(previous_payment > 0 AND payment_change / previous_payment > 0.5, false) AS is_spike
FROM paired
