"""Writing and reading lake tables.

Tables are directory-partitioned Snappy Parquet. `write_table` overwrites a
whole table; `write_load` writes one load into a folder of its own below its
load date, so loads of one day add up and a rerun replaces only itself, also
when it has no rows. Each task writes the rows it holds, up to one file for each
folder. Gathering a folder's rows in fewer files first would shuffle the whole table,
which moves more bytes than the table has on storage.

Reading back uses the writer's schema: partition values come back from the
directory names, and without a schema Spark would re-infer their types
(`is_current` would read as a string and an all-NULL year as `void`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrites the table at `path` (static overwrite of the whole table)."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_load(df: DataFrame, path: str, load_time: dt.datetime) -> DataFrame:
    """Writes one load (rows with `bronze_load_date`) and returns it as written."""
    utc = load_time.astimezone(dt.timezone.utc)
    folder = f"{path}/bronze_load_date={utc:%Y-%m-%d}/load={utc:%Y%m%dT%H%M%S%f}"
    rows = df.drop("bronze_load_date")
    write_table(rows, folder)
    back = df.sparkSession.read.schema(rows.schema).parquet(folder)
    return back.withColumn("bronze_load_date", F.lit(utc.date())).select(*df.columns)


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """All loads of a table; a column that some loads lack is NULL there."""
    return spark.read.option("mergeSchema", "true").parquet(path).drop("load")


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Reads a table written from `like`, with `like`'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Writes `df` and returns the written table, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return read_back(spark, path, df)
