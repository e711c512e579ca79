-- uses: _drug_fills
SELECT desynpuf_id, prod_srvc_id, count(*) AS fills,
       count(*) FILTER (WHERE gap > 30) AS late_refills, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
    SELECT desynpuf_id, prod_srvc_id,
           date_diff('day', srvc_dt, lead(srvc_dt) OVER (PARTITION BY desynpuf_id, prod_srvc_id ORDER BY srvc_dt, pde_id)) - days_supply AS gap
    FROM _drug_fills
) AS g
GROUP BY desynpuf_id, prod_srvc_id
HAVING count(*) >= 2
