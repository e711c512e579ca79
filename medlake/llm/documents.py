"""Reading document tables and keeping rows apart.

Operators that split texts and later put results together again key each row by
`doc_id` and a hash of its text. Rows that repeat a doc_id with another text
stay apart; fully repeated rows share their (equal) results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and text only; a null text is empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"].alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """As `keyed`, with all other columns carried along in the struct `rest`."""
    text = F.coalesce(docs["text"], F.lit(""))
    rest = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text"))
    return docs.select(docs["doc_id"].alias("doc_id"), F.hash(text).alias("text_key"), text.alias("text"), rest.alias("rest"))


def restored(docs: DataFrame, changed: DataFrame, *extra: str) -> DataFrame:
    """The columns of `docs` with the text (and its length, if there) of
    `changed`, then the extra columns, which replace columns of the same name."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns if c not in extra]
    return changed.select(*columns, *extra)


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def over_batches(
    frame: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply `work` to every Arrow batch of the frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return frame.mapInArrow(run, schema)


def fields(frame: DataFrame, kept: str, added: str) -> StructType:
    """A schema of columns of the frame and new ones given as DDL."""
    return StructType([*(frame.schema[c] for c in kept.split()), *StructType.fromDDL(added)])
