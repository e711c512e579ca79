-- One row per inpatient row and filled diagnosis slot, with the slot position.
SELECT desynpuf_id, clm_id,
       CASE WHEN regexp_full_match(clm_from_dt, '[0-9]{8}') THEN CAST(try_strptime(clm_from_dt, '%Y%m%d') AS DATE) END AS clm_from_dt,
       s.code AS diagnosis_code, CAST(s.seq AS INTEGER) AS diagnosis_sequence
FROM bronze_inpatient,
     UNNEST([
         {'seq': 1, 'code': icd9_dgns_cd_1}, {'seq': 2, 'code': icd9_dgns_cd_2},
         {'seq': 3, 'code': icd9_dgns_cd_3}, {'seq': 4, 'code': icd9_dgns_cd_4},
         {'seq': 5, 'code': icd9_dgns_cd_5}, {'seq': 6, 'code': icd9_dgns_cd_6},
         {'seq': 7, 'code': icd9_dgns_cd_7}, {'seq': 8, 'code': icd9_dgns_cd_8},
         {'seq': 9, 'code': icd9_dgns_cd_9}, {'seq': 10, 'code': icd9_dgns_cd_10}
     ]) AS u(s)
WHERE s.code IS NOT NULL AND s.code <> ''
