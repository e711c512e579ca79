-- uses: _drug_fills
SELECT desynpuf_id, CAST(year(srvc_dt) AS INTEGER) AS year, CAST(month(srvc_dt) AS INTEGER) AS month,
       count(DISTINCT prod_srvc_id) AS distinct_products, count(*) AS fills
FROM _drug_fills
GROUP BY 1, 2, 3
HAVING count(DISTINCT prod_srvc_id) >= 5
