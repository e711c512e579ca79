-- uses: silver_beneficiary_history
SELECT sp_state_code, condition, count(*) AS patients,
       count(*) FILTER (WHERE flag = '1') AS with_condition,
       count(*) FILTER (WHERE flag = '1') / count(*) AS share
FROM (
    SELECT sp_state_code, u.s.condition AS condition, u.s.flag AS flag
    FROM silver_beneficiary_history,
         UNNEST([
             {'condition': 'sp_alzhdmta', 'flag': sp_alzhdmta}, {'condition': 'sp_chf', 'flag': sp_chf},
             {'condition': 'sp_chrnkidn', 'flag': sp_chrnkidn}, {'condition': 'sp_cncr', 'flag': sp_cncr},
             {'condition': 'sp_copd', 'flag': sp_copd}, {'condition': 'sp_depressn', 'flag': sp_depressn},
             {'condition': 'sp_diabetes', 'flag': sp_diabetes}, {'condition': 'sp_ischmcht', 'flag': sp_ischmcht},
             {'condition': 'sp_osteoprs', 'flag': sp_osteoprs}, {'condition': 'sp_ra_oa', 'flag': sp_ra_oa},
             {'condition': 'sp_strketia', 'flag': sp_strketia}
         ]) AS u(s)
    WHERE is_current
) AS f
GROUP BY sp_state_code, condition
