-- uses: _landing_headers
SELECT file_path, data_type, CAST(len(names) AS INTEGER) AS column_count,
       names[1:10] AS first_columns,
       list_filter(CASE data_type
           WHEN 'beneficiary' THEN ['DESYNPUF_ID', 'BENE_BIRTH_DT', 'BENE_DEATH_DT', 'BENE_SEX_IDENT_CD', 'BENE_RACE_CD', 'BENE_ESRD_IND', 'SP_STATE_CODE', 'BENE_COUNTY_CD']
           WHEN 'inpatient' THEN ['DESYNPUF_ID', 'CLM_ID', 'SEGMENT', 'CLM_FROM_DT', 'CLM_THRU_DT', 'PRVDR_NUM', 'CLM_PMT_AMT', 'NCH_PRMRY_PYR_CLM_PD_AMT']
           WHEN 'outpatient' THEN ['DESYNPUF_ID', 'CLM_ID', 'SEGMENT', 'CLM_FROM_DT', 'CLM_THRU_DT', 'PRVDR_NUM', 'CLM_PMT_AMT']
           WHEN 'carrier' THEN ['DESYNPUF_ID', 'CLM_ID', 'CLM_FROM_DT', 'CLM_THRU_DT', 'ICD9_DGNS_CD_1', 'PRF_PHYSN_NPI']
           WHEN 'prescription' THEN ['DESYNPUF_ID', 'PDE_ID', 'SRVC_DT', 'PROD_SRVC_ID', 'QTY_DSPNSD_NUM', 'DAYS_SUPLY_NUM', 'TOT_RX_CST_AMT']
           ELSE CAST([] AS VARCHAR[]) END, lambda r: NOT list_contains(names, r)) AS missing_columns
FROM _landing_headers
