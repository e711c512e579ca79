-- The most recent delivery of each drug event.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY pde_id ORDER BY bronze_load_timestamp DESC, source_file DESC) AS rn
    FROM bronze_prescription
) AS v
WHERE rn = 1
