"""Type-2 slowly changing dimensions.

`scd2` turns a stream of loads into validity intervals: every row is a
version, valid from its load date until the next row's load date. Exact copies
are counted rather than windowed, so a window partition holds one row per
distinct delivery of a key, however many copies arrived.

`change_versions` is the change-detecting variant: a row opens a version only
when a tracked attribute differs (NULL equal to NULL) from the previous row.

`merge_scd2` folds a new batch into an existing history without touching keys
the batch does not carry: those rows are selected with an anti join and
copied unchanged, and only the touched keys are re-windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    effective_col: str,
    start: str = "effective_start_date",
    end: str = "effective_end_date",
    current: str = "is_current",
) -> DataFrame:
    """Adds validity columns: start = the row's `effective_col`, end = the next
    row's, or 9999-12-31 for the last row, which alone is current.

    Exact copies (rows equal in every column) are first collapsed with a
    counted aggregation, which partial aggregation shrinks map-side, so the
    window only holds distinct rows of a key however many copies were
    delivered. Each copy is then restored: every copy but the last ends on its
    own start date (its next row is the next copy); the last copy ends on the
    next distinct row's date and is current when there is none.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    nxt = F.lead(F.col(effective_col)).over(w)
    has_next = F.lead(F.lit(True)).over(w)
    windowed = counted.withColumns({"_next": nxt, "_has_next": has_next.isNotNull()})
    copies = windowed.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    last_copy = F.col("_i") == F.col("_copies")
    return copies.withColumns(
        {
            start: F.col(effective_col),
            end: F.when(last_copy, F.coalesce(F.col("_next"), F.lit(OPEN_END).cast("date"))).otherwise(
                F.col(effective_col)
            ),
            current: last_copy & ~F.col("_has_next"),
        }
    ).drop("_copies", "_next", "_has_next", "_i")


def change_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    tracked: Sequence[str],
    effective_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per version of each key; a row opens a version when it is the
    key's first or a tracked value differs (null-safe) from the previous row.

    Output: keys, version_number, effective_start_date, effective_end_date,
    is_current, then the tracked (and `keep`) values of the opening row.
    """
    # Exact copies never open a version, so they are dropped first (a
    # partial-aggregated distinct); the window then sees distinct rows only.
    df = df.distinct()
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    first = F.lag(F.lit(True)).over(w).isNull()
    changed = first
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
    opened = df.withColumn("_opens", changed).filter("_opens")
    wv = Window.partitionBy(*keys).orderBy(*_order(order_by))
    versions = opened.withColumns(
        {
            "version_number": F.row_number().over(wv).cast("int"),
            "effective_start_date": F.col(effective_col),
            "effective_end_date": F.coalesce(
                F.lead(F.col(effective_col)).over(wv), F.lit(OPEN_END).cast("date")
            ),
            "is_current": F.lead(F.lit(True)).over(wv).isNull(),
        }
    )
    return versions.select(
        *keys,
        "version_number",
        "effective_start_date",
        "effective_end_date",
        "is_current",
        *tracked,
        *[c for c in keep if c not in tracked and c not in keys],
    )


def merge_scd2(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    effective_col: str,
) -> DataFrame:
    """Folds `batch` (same columns as `history`, without the validity columns)
    into `history`; the result equals `scd2` over all rows.

    Keys absent from the batch keep their rows as they are (anti join, no
    window). Touched keys are rebuilt from their old rows plus the batch rows.
    """
    validity = ["effective_start_date", "effective_end_date", "is_current"]
    batch_keys = batch.select(*keys).distinct()
    untouched = history.join(batch_keys, list(keys), "left_anti")
    touched_old = history.join(batch_keys, list(keys), "left_semi").drop(*validity)
    rebuilt = scd2(
        touched_old.unionByName(batch.select(*touched_old.columns)),
        keys,
        order_by,
        effective_col,
    )
    return untouched.unionByName(rebuilt.select(*history.columns))


def merge_change_versions(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
    effective_col: str,
) -> DataFrame:
    """Folds `batch` rows into change-detecting history (`change_versions`
    output); the result equals `change_versions` over all rows provided every
    batch row of a key comes after that key's earlier rows in `order_by`.

    Keys absent from the batch, and closed versions of touched keys, are kept
    as they are. A touched key's current version is re-seeded ahead of its
    batch rows: a batch row that repeats its tracked values extends it, a
    change closes it, and new versions continue its numbering.
    """
    validity = ["version_number", "effective_start_date", "effective_end_date", "is_current"]
    batch_keys = batch.select(*keys).distinct()
    untouched = history.join(batch_keys, list(keys), "left_anti")
    touched = history.join(batch_keys, list(keys), "left_semi")
    closed = touched.filter(~F.col("is_current"))
    seed = touched.filter(F.col("is_current")).select(
        *keys, *tracked,
        F.col("effective_start_date").alias(effective_col),
        *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in order_by],
        F.lit(0).alias("_seed_order"),
        F.col("version_number").alias("_base"),
    )
    rows = batch.select(
        *keys, *tracked, effective_col, *order_by,
        F.lit(1).alias("_seed_order"), F.lit(None).cast("int").alias("_base"),
    )
    rebuilt = change_versions(
        seed.unionByName(rows), keys, ["_seed_order", *order_by], tracked, effective_col, keep=["_base"]
    )
    base = F.max("_base").over(Window.partitionBy(*keys))
    renumbered = rebuilt.withColumn(
        "version_number", (F.col("version_number") + F.coalesce(base, F.lit(1)) - 1).cast("int")
    ).drop("_base")
    cols = [*keys, *validity, *tracked]
    return untouched.select(*cols).unionByName(closed.select(*cols)).unionByName(renumbered.select(*cols))
