-- Latest version of each drug event, cleaned, with a service date and a product.
SELECT *
FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(srvc_dt, '[0-9]{8}') THEN CAST(try_strptime(srvc_dt, '%Y%m%d') AS DATE) END AS srvc_dt
           ),
           TRY_CAST(trunc(CASE WHEN regexp_full_match(days_suply_num, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(days_suply_num AS DOUBLE) END) AS INTEGER) AS days_supply
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pde_id ORDER BY bronze_load_timestamp DESC, source_file DESC) AS rn
        FROM bronze_prescription
    ) AS v
    WHERE rn = 1
) AS f
WHERE srvc_dt IS NOT NULL AND prod_srvc_id IS NOT NULL
