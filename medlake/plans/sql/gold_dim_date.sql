-- uses: _claims_with_provider, silver_prescriptions_clean
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT clm_from_dt AS x FROM _claims_with_provider
        UNION ALL SELECT clm_thru_dt FROM _claims_with_provider
        UNION ALL SELECT srvc_dt FROM silver_prescriptions_clean
    ) AS a
    HAVING min(x) IS NOT NULL
) AS days
