"""The jobs, each a function of (spark, data folder) returning a DataFrame.

`landing` validates deliveries, `bronze` loads them, `silver` and `gold` build
the layers, `reports`, `clinical`, `quality`, `history`, `approx`, `network`
and `models` answer questions over them, `catalog` publishes tables for SQL,
and `refresh` runs the whole chain. `expected` assembles the SQL statements
in `sql/` that state what the deterministic reports return.
"""
