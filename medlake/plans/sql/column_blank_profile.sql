-- Per column of the outpatient table: rows, NULLs, blank values, distinct non-NULL values.
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t\n\r]*')) AS blank_values,
       count(DISTINCT value) AS distinct_values
FROM (
    FROM (
        SELECT COLUMNS(* EXCLUDE (bronze_load_timestamp, bronze_load_date)),
               strftime(bronze_load_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS bronze_load_timestamp,
               CAST(bronze_load_date AS VARCHAR) AS bronze_load_date
        FROM bronze_outpatient
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
) AS cells
GROUP BY column_name
