-- Institutional claim rows with a non-blank provider number and the payment read as a number.
SELECT prvdr_num, desynpuf_id, clm_id,
       CASE WHEN regexp_full_match(clm_pmt_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(clm_pmt_amt AS DOUBLE) END AS pay
FROM (SELECT prvdr_num, desynpuf_id, clm_id, clm_pmt_amt FROM bronze_inpatient
      UNION ALL SELECT prvdr_num, desynpuf_id, clm_id, clm_pmt_amt FROM bronze_outpatient) AS r
WHERE prvdr_num IS NOT NULL AND NOT regexp_full_match(prvdr_num, '[ \t\n\r]*')
