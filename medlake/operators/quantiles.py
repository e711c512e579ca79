"""Exact nearest-rank percentiles per group, without gathering a group.

The nearest-rank q-percentile of n values is the value at 1-based position
ceil(q * n) in ascending order. Sorting a whole group in one task would put
an entire year of drug events on one executor, so the exact value is found in
two distributed passes:

1. One aggregation gives, per group, n and approximate percentiles at
   q - m and q + m (Greenwald-Khanna, rank error at most n / ACCURACY), with a
   margin m that is twice that error. The exact answer lies between them.
2. Rows strictly below the low bound are only counted; the rows inside the
   band (about 4 n / ACCURACY of them) are counted per distinct value and
   ranked by a running count, and the value whose rank span holds
   k - below is the answer. A value repeated across many rows is one row here.

Both passes are partial + final aggregations or a window over the narrow band,
so no task ever holds more than the band of one group. The band is checked: if
the answer's rank does not fall inside it, the result is NULL rather than a
wrong value (this cannot happen while the sketch keeps its error bound).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    names: Sequence[str],
    count_col: str = "n",
) -> DataFrame:
    """Per group: `count_col` = n and one column per percent (integer 1..100)
    holding the exact nearest-rank percentile of `value_col` (NULLs ignored)."""
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    margin = 2.0 / ACCURACY
    probes = []
    for p in percents:
        probes += [max(0.0, p / 100.0 - margin), min(1.0, p / 100.0 + margin)]
    stats = vals.groupBy(*group_cols).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", probes, ACCURACY).alias("_probe"),
    )
    bands = stats.select(
        *group_cols,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        # k = ceil(p * n / 100) in exact integer arithmetic
                        ((F.col("_n") * p + 99) / 100).cast("long").alias("_k"),
                        F.col("_probe")[2 * i].alias("_lo"),
                        F.col("_probe")[2 * i + 1].alias("_hi"),
                    )
                    for i, p in enumerate(percents)
                ]
            )
        ).alias("_b"),
    ).select(*group_cols, "_n", "_b.*")
    # Narrow band rows and counts below the band, per group and percentile.
    j = vals.join(bands, list(group_cols))
    below = (
        j.filter(F.col("_v") < F.col("_lo"))
        .groupBy(*group_cols, "_q")
        .agg(F.count("*").alias("_below"))
    )
    band = j.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    # Count each distinct value in the band first, so a value repeated many
    # times is one row in the window; the running count gives its rank span.
    counts = band.groupBy(*group_cols, "_q", "_k", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group_cols, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("_c").over(w))
    start = F.coalesce(F.col("_below"), F.lit(0))
    picked = (
        ranked.join(below, [*group_cols, "_q"], "left")
        .filter((start + F.col("_upto") - F.col("_c") < F.col("_k")) & (start + F.col("_upto") >= F.col("_k")))
        .select(*group_cols, "_q", F.col("_v").alias("_ans"))
    )
    out = bands.select(*group_cols, "_n", "_q").join(picked, [*group_cols, "_q"], "left")
    wide = out.groupBy(*group_cols).agg(
        F.first("_n").alias(count_col),
        *[F.max(F.when(F.col("_q") == i, F.col("_ans"))).alias(nm) for i, nm in enumerate(names)],
    )
    return wide
