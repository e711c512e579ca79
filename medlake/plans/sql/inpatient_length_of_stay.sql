-- uses: _inpatient_stays
SELECT CAST(year(from_dt) AS INTEGER) AS admission_year, count(*) AS stays,
       avg(date_diff('day', from_dt, thru_dt)) AS avg_length,
       CAST(max(date_diff('day', from_dt, thru_dt)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE date_diff('day', from_dt, thru_dt) > 30) AS long_stays
FROM _inpatient_stays
GROUP BY 1
