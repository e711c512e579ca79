"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of up to `rows` documents of each label, the same on
    every run, outside the held-out fold. `rows` is the only bound: texts come whole."""
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("doc_id").isNotNull())
    known = known.where(~held_out(F.col("doc_id")))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = reduce(
        DataFrame.unionByName,
        (known.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows) for value in (0, 1)),
    )
    # at most 2 * rows small rows, so the broadcast is bounded
    texts = docs.select("doc_id", "text").where("text != ''")
    found = texts.join(F.broadcast(chosen), "doc_id").limit(2 * rows).collect()
    found.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return [r["text"] for r in found], [r["label"] for r in found]
