-- A row opens a version when it is the id's first or a tracked value differs from the previous row.
SELECT desynpuf_id, CAST(row_number() OVER w AS INTEGER) AS version_number,
       bronze_load_date AS effective_start_date,
       coalesce(lead(bronze_load_date) OVER w, DATE '9999-12-31') AS effective_end_date,
       lead(bronze_load_date) OVER w IS NULL AS is_current,
       bene_birth_dt, bene_death_dt, bene_sex_ident_cd, bene_race_cd, bene_esrd_ind, sp_state_code,
       bene_county_cd, sp_alzhdmta, sp_chf, sp_chrnkidn, sp_cncr, sp_copd, sp_depressn, sp_diabetes,
       sp_ischmcht, sp_osteoprs, sp_ra_oa, sp_strketia
FROM (
    SELECT *,
           lag(desynpuf_id) OVER p IS NULL
           OR (bene_birth_dt IS DISTINCT FROM lag(bene_birth_dt) OVER p)
           OR (bene_death_dt IS DISTINCT FROM lag(bene_death_dt) OVER p)
           OR (bene_sex_ident_cd IS DISTINCT FROM lag(bene_sex_ident_cd) OVER p)
           OR (bene_race_cd IS DISTINCT FROM lag(bene_race_cd) OVER p)
           OR (bene_esrd_ind IS DISTINCT FROM lag(bene_esrd_ind) OVER p)
           OR (sp_state_code IS DISTINCT FROM lag(sp_state_code) OVER p)
           OR (bene_county_cd IS DISTINCT FROM lag(bene_county_cd) OVER p)
           OR (sp_alzhdmta IS DISTINCT FROM lag(sp_alzhdmta) OVER p)
           OR (sp_chf IS DISTINCT FROM lag(sp_chf) OVER p)
           OR (sp_chrnkidn IS DISTINCT FROM lag(sp_chrnkidn) OVER p)
           OR (sp_cncr IS DISTINCT FROM lag(sp_cncr) OVER p)
           OR (sp_copd IS DISTINCT FROM lag(sp_copd) OVER p)
           OR (sp_depressn IS DISTINCT FROM lag(sp_depressn) OVER p)
           OR (sp_diabetes IS DISTINCT FROM lag(sp_diabetes) OVER p)
           OR (sp_ischmcht IS DISTINCT FROM lag(sp_ischmcht) OVER p)
           OR (sp_osteoprs IS DISTINCT FROM lag(sp_osteoprs) OVER p)
           OR (sp_ra_oa IS DISTINCT FROM lag(sp_ra_oa) OVER p)
           OR (sp_strketia IS DISTINCT FROM lag(sp_strketia) OVER p) AS opens
    FROM bronze_beneficiary
    WINDOW p AS (PARTITION BY desynpuf_id ORDER BY bronze_load_timestamp, source_file)
) AS r
WHERE opens
WINDOW w AS (PARTITION BY desynpuf_id ORDER BY bronze_load_timestamp, source_file)
