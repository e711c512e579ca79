-- uses: _inpatient_stays
SELECT desynpuf_id, min(from_dt) AS episode_start, max(thru_dt) AS episode_end,
       count(*) AS stays, coalesce(sum(payment), 0.0) AS total_payment
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY desynpuf_id ORDER BY from_dt, thru_dt, clm_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
    FROM (
        SELECT *, CASE WHEN prev_max IS NULL OR date_diff('day', prev_max, from_dt) > 1 THEN 1 ELSE 0 END AS opens
        FROM (
            SELECT *, max(thru_dt) OVER (PARTITION BY desynpuf_id ORDER BY from_dt, thru_dt, clm_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
            FROM _inpatient_stays
        ) AS a
    ) AS b
) AS c
GROUP BY desynpuf_id, episode_no
