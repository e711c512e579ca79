-- Cleaned drug events: parsed date, typed measures, cost per day.
SELECT desynpuf_id, pde_id, srvc_dt, prod_srvc_id, qty_dspnsd_num, days_suply_num, ptnt_pay_amt,
       tot_rx_cst_amt, bronze_load_timestamp, bronze_load_date, source_file,
       CAST(year(srvc_dt) AS INTEGER) AS prescription_year,
       CAST(month(srvc_dt) AS INTEGER) AS prescription_month,
       qty_dispensed, days_supply, total_cost, patient_pay,
       CASE WHEN days_supply > 0 AND total_cost > 0 THEN total_cost / days_supply ELSE 0.0 END AS cost_per_day
FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(srvc_dt, '[0-9]{8}') THEN CAST(try_strptime(srvc_dt, '%Y%m%d') AS DATE) END AS srvc_dt
           ),
           TRY_CAST(trunc(CASE WHEN regexp_full_match(qty_dspnsd_num, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(qty_dspnsd_num AS DOUBLE) END) AS INTEGER) AS qty_dispensed,
           TRY_CAST(trunc(CASE WHEN regexp_full_match(days_suply_num, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(days_suply_num AS DOUBLE) END) AS INTEGER) AS days_supply,
           CASE WHEN regexp_full_match(tot_rx_cst_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tot_rx_cst_amt AS DOUBLE) END AS total_cost,
           CASE WHEN ptnt_pay_amt IS NULL THEN 0.0
                WHEN regexp_full_match(ptnt_pay_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ptnt_pay_amt AS DOUBLE) END AS patient_pay
    FROM bronze_prescription
) AS p
