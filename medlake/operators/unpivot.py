"""Unpivot of numbered repeating columns (`icd9_dgns_cd_1`, `_2`, ...).

All slots are unpivoted in one `posexplode` over an array of the slot
columns, so the table is scanned once and the rows stay in their partitions
(no shuffle). A slot's sequence is its 1-based position among the matching
columns in table order, not the number in its name, and gaps are not
renumbered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_columns(df: DataFrame, prefix: str) -> list[str]:
    """Columns named `<prefix><n>`, in table column order."""
    pat = re.compile(re.escape(prefix) + r"[0-9]+$")
    return [c for c in df.columns if pat.match(c)]


def unpivot_slots(
    df: DataFrame,
    prefix: str,
    value_col: str,
    sequence_col: str,
    carry: list[str],
) -> DataFrame:
    """One row per input row and filled slot (neither NULL nor '').

    Values are kept exactly as delivered: white space, padding and case stay.
    """
    slots = slot_columns(df, prefix)
    if not slots:
        return df.select(*carry, F.lit(None).cast("string").alias(value_col),
                         F.lit(None).cast("int").alias(sequence_col)).limit(0)
    exploded = df.select(
        *carry, F.posexplode(F.array(*[F.col(c).cast("string") for c in slots]))
    )
    return exploded.filter(F.col("col").isNotNull() & (F.col("col") != "")).select(
        *carry,
        F.col("col").alias(value_col),
        (F.col("pos") + 1).cast("int").alias(sequence_col),
    )
