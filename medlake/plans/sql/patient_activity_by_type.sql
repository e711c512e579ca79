-- Row counts per beneficiary id in each activity table, side by side.
SELECT desynpuf_id,
       count(*) FILTER (WHERE src = 'inpatient') AS inpatient_rows,
       count(*) FILTER (WHERE src = 'outpatient') AS outpatient_rows,
       count(*) FILTER (WHERE src = 'carrier') AS carrier_rows,
       count(*) FILTER (WHERE src = 'prescription') AS prescription_rows
FROM (
    SELECT desynpuf_id, 'inpatient' AS src FROM bronze_inpatient
    UNION ALL SELECT desynpuf_id, 'outpatient' FROM bronze_outpatient
    UNION ALL SELECT desynpuf_id, 'carrier' FROM bronze_carrier
    UNION ALL SELECT desynpuf_id, 'prescription' FROM bronze_prescription
) AS a
GROUP BY desynpuf_id
