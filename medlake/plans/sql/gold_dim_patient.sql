-- One row per beneficiary version (identical repeated rows once) with an md5 surrogate key.
SELECT md5(concat_ws(chr(1), 'patient', coalesce(desynpuf_id, chr(0)),
                     coalesce(CAST(epoch_us(bronze_load_timestamp) AS VARCHAR), chr(0)),
                     coalesce(source_file, chr(0)))) AS patient_key,
       desynpuf_id, bronze_load_timestamp, source_file,
       CASE bene_sex_ident_cd WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Unknown' END AS gender,
       CASE bene_race_cd WHEN '1' THEN 'White' WHEN '2' THEN 'Black' WHEN '3' THEN 'Other' WHEN '5' THEN 'Hispanic' ELSE 'Unknown' END AS race,
       CAST(floor(date_diff('day', bene_birth_dt, DATE '2011-01-01') / 365.25) AS BIGINT) AS age,
       bene_birth_dt, bene_death_dt,
       bene_death_dt IS NOT NULL AS is_deceased,
       sp_state_code, bene_county_cd, bene_esrd_ind,
       CAST((CASE WHEN sp_alzhdmta = '1' THEN 1 ELSE 0 END) + (CASE WHEN sp_chf = '1' THEN 1 ELSE 0 END)
          + (CASE WHEN sp_chrnkidn = '1' THEN 1 ELSE 0 END) + (CASE WHEN sp_cncr = '1' THEN 1 ELSE 0 END)
          + (CASE WHEN sp_copd = '1' THEN 1 ELSE 0 END) + (CASE WHEN sp_depressn = '1' THEN 1 ELSE 0 END)
          + (CASE WHEN sp_diabetes = '1' THEN 1 ELSE 0 END) + (CASE WHEN sp_ischmcht = '1' THEN 1 ELSE 0 END)
          + (CASE WHEN sp_osteoprs = '1' THEN 1 ELSE 0 END) + (CASE WHEN sp_ra_oa = '1' THEN 1 ELSE 0 END)
          + (CASE WHEN sp_strketia = '1' THEN 1 ELSE 0 END) AS INTEGER) AS chronic_condition_count,
       bronze_load_date AS effective_start_date,
       coalesce(lead(bronze_load_date) OVER w, DATE '9999-12-31') AS effective_end_date,
       lead(bronze_load_date) OVER w IS NULL AS is_current
FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(bene_birth_dt, '[0-9]{8}') THEN CAST(try_strptime(bene_birth_dt, '%Y%m%d') AS DATE) END AS bene_birth_dt,
               CASE WHEN regexp_full_match(bene_death_dt, '[0-9]{8}') THEN CAST(try_strptime(bene_death_dt, '%Y%m%d') AS DATE) END AS bene_death_dt
           )
    FROM (SELECT DISTINCT * FROM bronze_beneficiary) AS d
) AS b
WINDOW w AS (PARTITION BY desynpuf_id ORDER BY bronze_load_timestamp, source_file)
