-- Rows per claim type and date anomaly; all fifteen combinations appear.
SELECT t.claim_type, a.anomaly, coalesce(sum(CASE a.anomaly
           WHEN 'from_missing' THEN f_missing WHEN 'from_unparseable' THEN f_bad
           WHEN 'thru_missing' THEN t_missing WHEN 'thru_unparseable' THEN t_bad
           ELSE inverted END), 0) AS rows
FROM (VALUES ('inpatient'), ('outpatient'), ('carrier')) AS t(claim_type)
CROSS JOIN (VALUES ('from_missing'), ('from_unparseable'), ('thru_missing'), ('thru_unparseable'), ('thru_before_from')) AS a(anomaly)
LEFT JOIN (
    SELECT claim_type,
           CAST(f IS NULL OR f = '' AS INTEGER) AS f_missing,
           CAST(NOT (f IS NULL OR f = '') AND pf IS NULL AS INTEGER) AS f_bad,
           CAST(t IS NULL OR t = '' AS INTEGER) AS t_missing,
           CAST(NOT (t IS NULL OR t = '') AND pt IS NULL AS INTEGER) AS t_bad,
           CAST(coalesce(pt < pf, false) AS INTEGER) AS inverted
    FROM (
        SELECT claim_type, f, t,
               CASE WHEN regexp_full_match(f, '[0-9]{8}') THEN CAST(try_strptime(f, '%Y%m%d') AS DATE) END AS pf,
               CASE WHEN regexp_full_match(t, '[0-9]{8}') THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS pt
        FROM (
            SELECT 'inpatient' AS claim_type, clm_from_dt AS f, clm_thru_dt AS t FROM bronze_inpatient
            UNION ALL SELECT 'outpatient', clm_from_dt, clm_thru_dt FROM bronze_outpatient
            UNION ALL SELECT 'carrier', clm_from_dt, clm_thru_dt FROM bronze_carrier
        ) AS u
    ) AS p
) AS r ON r.claim_type = t.claim_type
GROUP BY t.claim_type, a.anomaly
