-- The most recent delivery of each outpatient claim segment.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY clm_id, segment ORDER BY bronze_load_timestamp DESC, source_file DESC) AS rn
    FROM bronze_outpatient
) AS v
WHERE rn = 1
