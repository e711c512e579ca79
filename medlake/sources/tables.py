"""Table readers.

A data folder holds one Parquet table per name (`<folder>/<name>.parquet`).
Reads are plain `spark.read.parquet`, so filters and projections written
later reach the scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# Institutional and physician claim tables, in the order reports list them.
CLAIM_TYPES = ["inpatient", "outpatient", "carrier"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist (dependent outputs are skipped)."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException:
        return None


def bronze(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """A Bronze table by dataset name: beneficiary, inpatient, outpatient, carrier, prescription."""
    return read_table(spark, data_dir, f"bronze_{kind}")
