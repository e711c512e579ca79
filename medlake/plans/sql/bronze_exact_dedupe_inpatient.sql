-- One row per distinct business content and load; the smallest source file is kept.
SELECT desynpuf_id, clm_id, segment, clm_from_dt, clm_thru_dt, prvdr_num, clm_pmt_amt,
       nch_prmry_pyr_clm_pd_amt, at_physn_npi, clm_admsn_dt, clm_utlztn_day_cnt, admtng_icd9_dgns_cd,
       icd9_dgns_cd_1, icd9_dgns_cd_2, icd9_dgns_cd_3, icd9_dgns_cd_4, icd9_dgns_cd_5, icd9_dgns_cd_6,
       icd9_dgns_cd_7, icd9_dgns_cd_8, icd9_dgns_cd_9, icd9_dgns_cd_10, icd9_prcdr_cd_1, icd9_prcdr_cd_2,
       icd9_prcdr_cd_3, icd9_prcdr_cd_4, icd9_prcdr_cd_5, icd9_prcdr_cd_6,
       bronze_load_timestamp, any_value(bronze_load_date) AS bronze_load_date, min(source_file) AS source_file
FROM bronze_inpatient
GROUP BY ALL
