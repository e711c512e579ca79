-- uses: _inpatient_stays
SELECT CAST(year(s.thru_dt) AS INTEGER) AS discharge_year, count(*) AS discharges,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM _inpatient_stays AS t
           WHERE t.desynpuf_id = s.desynpuf_id
             AND date_diff('day', s.thru_dt, t.from_dt) BETWEEN 1 AND 30)) AS readmitted,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM _inpatient_stays AS t
           WHERE t.desynpuf_id = s.desynpuf_id
             AND date_diff('day', s.thru_dt, t.from_dt) BETWEEN 1 AND 30)) / count(*) AS rate
FROM _inpatient_stays AS s
GROUP BY 1
