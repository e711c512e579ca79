-- uses: beneficiary_change_versions
SELECT desynpuf_id, version_number, from_state, sp_state_code AS to_state, effective_start_date AS move_date
FROM (
    SELECT *, lag(sp_state_code) OVER w AS from_state, lag(version_number) OVER w AS prev_version
    FROM beneficiary_change_versions
    WINDOW w AS (PARTITION BY desynpuf_id ORDER BY version_number)
) AS v
WHERE prev_version IS NOT NULL AND from_state IS DISTINCT FROM sp_state_code
