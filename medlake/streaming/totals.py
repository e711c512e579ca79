"""Streaming monthly totals with a trailing event-time watermark.

The watermark for micro-batch k is the latest event date seen in batches
before k minus a delay; a row of batch k whose event date is before it is
dropped as too late. (Spark's built-in late-row filter for aggregations uses
the previous batch's watermark, one batch behind this rule, so the rule is
applied explicitly.)

Each batch records its own latest event date in a small progress table and
writes its partial totals per month under its batch id (overwritten on
replay, so exactly once). The result is the sum of the partials. The only
value read back per batch is one scalar from the progress table, which has
one row per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_watermarked_totals(
    spark: SparkSession,
    stream: DataFrame,
    event_col: str,
    value_col: str,
    delay_days: int,
    sink_path: str,
    checkpoint: str,
) -> None:
    """Processes every batch available in `stream` and stops.

    `stream` carries `event_col` (date; NULL rows are ignored) and `value_col`.
    """
    progress_path = f"{sink_path}/progress"
    totals_path = f"{sink_path}/totals"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(event_col).isNotNull())
        try:
            prior = (
                spark.read.parquet(progress_path)
                .filter(F.col("batch_id") < batch_id)
                .agg(F.max("max_event").alias("m"))
                .first()["m"]
            )
        except AnalysisException:
            prior = None  # first batch: no progress recorded yet
        kept = rows
        if prior is not None:
            watermark = prior - dt.timedelta(days=delay_days)
            kept = rows.filter(F.col(event_col) >= F.lit(watermark))
        partial = kept.groupBy(
            F.year(event_col).alias("year"), F.month(event_col).alias("month")
        ).agg(F.count("*").alias("claim_rows"), F.sum(value_col).alias("total_payment"))
        partial.write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")
        rows.agg(F.max(event_col).alias("max_event")).write.mode("overwrite").parquet(
            f"{progress_path}/batch_id={batch_id}"
        )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monthly_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    parts = spark.read.parquet(f"{sink_path}/totals")
    return parts.groupBy("year", "month").agg(
        F.sum("claim_rows").alias("claim_rows"),
        F.coalesce(F.sum("total_payment"), F.lit(0.0)).alias("total_payment"),
    ).filter(F.col("claim_rows") > 0)
