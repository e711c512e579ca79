-- uses: gold_dim_patient
SELECT desynpuf_id, gender, race, age, sp_state_code, bene_county_cd, is_deceased,
       chronic_condition_count, effective_start_date, effective_end_date
FROM gold_dim_patient
WHERE effective_start_date <= DATE '2010-06-30' AND DATE '2010-06-30' < effective_end_date
