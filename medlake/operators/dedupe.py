"""Duplicate handling for delivered rows.

`latest_version` keeps the most recent delivery of each key (resends and
corrections collapse to one row). It is a hash aggregation of `max_by` over
the delivery order, so map-side partial aggregation collapses the copies of a
hot key before the shuffle instead of sending them all to one task.

`exact_dedupe` removes rows that repeat the same business content within one
load, keeping the smallest source file; it is likewise one partial + final
aggregation keyed by the content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["bronze_load_timestamp", "bronze_load_date", "source_file"]


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("bronze_load_timestamp", "source_file"),
) -> DataFrame:
    """One row per key: the row with the greatest `order_by` tuple, unchanged."""
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    kept = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_row"))
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def earliest_version(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("bronze_load_timestamp", "source_file"),
) -> DataFrame:
    """One row per key: the row with the smallest `order_by` tuple, unchanged."""
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    kept = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_row"))
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def business_columns(df: DataFrame, audit: Sequence[str] = AUDIT_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in set(audit)]


def exact_dedupe(
    df: DataFrame,
    within: Sequence[str] = ("bronze_load_timestamp",),
    keep_min: str = "source_file",
    audit: Sequence[str] = AUDIT_COLUMNS,
) -> DataFrame:
    """One row per distinct (business values, `within`) with NULL equal to NULL;
    `keep_min` is the smallest value among the merged rows. Other audit columns
    are taken from a merged row (they are constant within `within`)."""
    biz = business_columns(df, audit)
    others = [c for c in audit if c not in within and c != keep_min]
    aggs = [F.min(keep_min).alias(keep_min)] + [F.first(c).alias(c) for c in others]
    out = df.groupBy(*biz, *within).agg(*aggs)
    return out.select(*df.columns)
