"""medlake: a Spark-native claims lakehouse.

Landed CSV deliveries are validated, loaded into audited Bronze tables,
refined into Silver tables (type-2 beneficiary history, unified claims,
cleaned drug events, unpivoted diagnosis and procedure codes) and published
as a Gold star schema with integrity checks and analytic reports.

Every job is a DataFrame plan: Catalyst pushes filters and projections into
the Parquet scans, and the wide operations (joins, aggregations, windows)
shuffle on their natural keys.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
