"""Streaming de-duplication: the first delivered row of each key wins.

"First" means the smallest (load timestamp, source file). The stream keeps,
per key, the minimum of that ordering together with the row in Spark's state
store (`min_by` in a streaming aggregation), so the answer does not depend on
how loads are cut into micro-batches or in which order they arrive. Each
micro-batch emits the keys it touched (update mode) into a folder named by its
batch id; a replayed batch overwrites its own folder, so output is exactly
once. The current result is, per key, the row emitted by the latest batch.

State size grows with the number of distinct keys; on a cluster use the
RocksDB state store provider for this job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def first_rows(stream: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Streaming plan: per key, the row with the smallest `order_by` tuple."""
    row = F.struct(*[F.col(c) for c in columns])
    order = F.struct(*[F.col(c) for c in order_by])
    return stream.groupBy(key).agg(F.min_by(row, order).alias("_row"))


def run_first_delivery(
    spark: SparkSession,
    source_path: str,
    schema: StructType | str,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    sink_path: str,
    checkpoint: str,
) -> None:
    """Processes every file not yet seen under `source_path` as one batch and stops."""
    stream = spark.readStream.schema(schema).parquet(source_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    query = (
        first_rows(stream, key, order_by, columns)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_first_rows(spark: SparkSession, sink_path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The kept row per key: the one emitted by the latest batch."""
    updates = spark.read.parquet(sink_path)
    latest = updates.groupBy(key).agg(F.max_by("_row", "batch_id").alias("_row"))
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in columns])
