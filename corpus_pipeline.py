"""From raw documents to training tokens.

Each stage reads what the one before it kept: low-quality documents go, then
lines that many documents share, then near copies, then documents that hold
benchmark items; the rest is encoded. Stages are written as Parquet, so a lost
executor repeats a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality
from medlake.llm.documents import read
from medlake.session import work_dir

#: Documents this similar are near copies. 146 signature values in 29 bands of 5
#: miss a pair at 80 % similarity once in 100,000.
NEAR_COPY_PERCENT = 80
NEAR_COPY_PERMUTATIONS = 73


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.remove_frequent_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.without_near_duplicates(docs, NEAR_COPY_PERCENT, NEAR_COPY_PERMUTATIONS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of each document."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_frequent_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`."""
    folder, docs = work_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
