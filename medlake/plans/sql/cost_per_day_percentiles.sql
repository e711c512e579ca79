-- uses: silver_prescriptions_clean
SELECT prescription_year, count(*) AS fills,
       max(cost_per_day) FILTER (WHERE r = (n * 50 + 99) // 100) AS p50,
       max(cost_per_day) FILTER (WHERE r = (n * 90 + 99) // 100) AS p90,
       max(cost_per_day) FILTER (WHERE r = (n * 99 + 99) // 100) AS p99
FROM (
    SELECT prescription_year, cost_per_day,
           row_number() OVER (PARTITION BY prescription_year ORDER BY cost_per_day) AS r,
           count(*) OVER (PARTITION BY prescription_year) AS n
    FROM silver_prescriptions_clean
    WHERE cost_per_day > 0 AND prescription_year IS NOT NULL
) AS ranked
GROUP BY prescription_year
