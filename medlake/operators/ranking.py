"""Top-k reports.

`top_k` sorts by the ranking columns and keeps the first k rows. Spark plans
`orderBy(...).limit(k)` as TakeOrderedAndProject: every task keeps only its
own best k rows and the final merge sees k rows per task, so the ranking
never gathers the whole input in one place. The rank column is numbered over
those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    best = df.orderBy(*order_by).limit(k)
    # The window holds at most k rows.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select(rank_col, *[c for c in best.columns])
