-- Per activity source: rows, rows of ids with no beneficiary, distinct such ids.
SELECT s.source,
       coalesce(count(a.desynpuf_id), 0) AS total_rows,
       coalesce(count(a.desynpuf_id) FILTER (WHERE a.orphan), 0) AS orphan_rows,
       coalesce(count(DISTINCT a.desynpuf_id) FILTER (WHERE a.orphan), 0) AS orphan_ids
FROM (VALUES ('inpatient'), ('outpatient'), ('carrier'), ('prescription')) AS s(source)
LEFT JOIN (
    SELECT x.source, x.desynpuf_id,
           x.desynpuf_id NOT IN (SELECT desynpuf_id FROM bronze_beneficiary) AS orphan
    FROM (
        SELECT 'inpatient' AS source, desynpuf_id FROM bronze_inpatient
        UNION ALL SELECT 'outpatient', desynpuf_id FROM bronze_outpatient
        UNION ALL SELECT 'carrier', desynpuf_id FROM bronze_carrier
        UNION ALL SELECT 'prescription', desynpuf_id FROM bronze_prescription
    ) AS x
) AS a ON a.source = s.source
GROUP BY s.source
