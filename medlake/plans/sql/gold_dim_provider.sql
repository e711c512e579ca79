-- One row per non-blank institutional provider number, with its claim rows.
SELECT prvdr_num,
       md5(concat_ws(chr(1), 'provider', coalesce(prvdr_num, chr(0)))) AS provider_key,
       count(*) AS claim_rows
FROM (SELECT prvdr_num FROM bronze_inpatient UNION ALL SELECT prvdr_num FROM bronze_outpatient) AS p
WHERE prvdr_num IS NOT NULL AND NOT regexp_full_match(prvdr_num, '[ \t\n\r]*')
GROUP BY prvdr_num
