-- uses: _inpatient_stays
WITH coded AS (
    SELECT s.prvdr_num, s.payment, b.icd9_dgns_cd_1 AS code
    FROM _inpatient_stays AS s
    JOIN (
        SELECT clm_id, icd9_dgns_cd_1,
               row_number() OVER (PARTITION BY clm_id ORDER BY bronze_load_timestamp DESC, source_file DESC) AS rn
        FROM bronze_inpatient WHERE segment = '1'
    ) AS b ON s.clm_id IS NOT DISTINCT FROM b.clm_id AND b.rn = 1
    WHERE s.payment IS NOT NULL AND regexp_matches(s.prvdr_num, '\S') AND b.icd9_dgns_cd_1 <> ''
), expected AS (
    SELECT *, avg(payment) OVER (PARTITION BY code) AS usual FROM coded
)
SELECT prvdr_num, count(*) AS stays, sum(payment) AS observed_payment, sum(usual) AS expected_payment,
       CASE WHEN sum(usual) > 0 THEN sum(payment) / sum(usual) END AS cost_index
FROM expected
GROUP BY prvdr_num
