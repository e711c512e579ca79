"""Per-entity sequence functions that stay balanced when one entity is huge.

A plain `Window.partitionBy(entity)` sends every row of an entity to one task;
an entity holding a third of all rows would make that task a third of the job.
These operators instead range-partition the rows on (entity, order), so a hot
entity's run is cut into consecutive slices over many tasks, compute the
function inside each (slice, entity) group, and repair the slice boundaries:

- Each slice reports a one-row summary per entity (its first row, its
  maximum). A window over those summaries, keyed by the entity and ordered by
  slice, gives what an entity's earlier or later slices contribute.
- Only an entity that continues across a slice boundary needs a repair, and a
  boundary is crossed by at most one entity, so the repair table has at most
  one row per slice. That bound (the partition count) is what makes it safe to
  broadcast back onto the rows.

The slice id is `spark_partition_id()` right after the range exchange, stored
with the rows by a reliable checkpoint so that every branch of the plan (and
any recomputation) sees the same slice for a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int | None) -> DataFrame:
    """Rows range-partitioned on (keys, order) and tagged with their slice.

    The tagged rows are checkpointed (reliably, to the checkpoint directory)
    before use: the sliced rows feed two branches of the plan, and two range
    exchanges sampled separately from a freshly shuffled input could draw
    different bounds. The checkpoint fixes one assignment for both branches
    and also cuts the lineage.
    """
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def next_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    parts: int | None = None,
) -> DataFrame:
    """Adds `next_<c>` for each of `cols`: the value on the entity's next row
    in `order` (NULL on its last row), like `lead` over the entity."""
    r = _slices(df, keys, order, parts)
    w = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = r.withColumns({f"next_{c}": F.lead(c).over(w) for c in cols}).withColumn(
        "_last", F.lead(F.lit(True)).over(w).isNull()
    )
    firsts = r.groupBy("_slice", *keys).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_first")
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    repair = (
        firsts.withColumn("_next_first", F.lead("_first").over(ws))
        .filter(F.col("_next_first").isNotNull())
        .select("_slice", *keys, "_next_first")
    )
    out = local.join(F.broadcast(repair), ["_slice", *keys], "left")
    fixed = {
        f"next_{c}": F.when(F.col("_last"), F.col("_next_first").getField(c)).otherwise(F.col(f"next_{c}"))
        for c in cols
    }
    return out.withColumns(fixed).drop("_last", "_next_first", "_slice")


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    out_col: str,
    inclusive: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Adds `out_col`: the maximum of `col` over the entity's earlier rows in
    `order` (and the row itself when `inclusive`); NULL when there are none."""
    r = _slices(df, keys, order, parts)
    w = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local = r.withColumn("_local", F.max(col).over(w))
    maxima = r.groupBy("_slice", *keys).agg(F.max(col).alias("_m"))
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    repair = (
        maxima.withColumn("_carry", F.max("_m").over(ws))
        .filter(F.col("_carry").isNotNull())
        .select("_slice", *keys, "_carry")
    )
    out = local.join(F.broadcast(repair), ["_slice", *keys], "left")
    return out.withColumn(out_col, F.greatest("_local", "_carry")).drop("_local", "_carry", "_slice")


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    out_col: str,
    parts: int | None = None,
) -> DataFrame:
    """Adds `out_col`, the row's number within its entity from 1 in `order`, and
    `previous_<col>`, the value of `col` on the entity's row before (NULL on the first)."""
    r = _slices(df, keys, order, parts)
    w = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = r.withColumns({"_no": F.row_number().over(w), "_previous": F.lag(col).over(w)})
    slices = r.groupBy("_slice", *keys).agg(
        F.count("*").alias("_rows"), F.max_by(col, F.struct(*order)).alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    repair = (
        slices.withColumns({
            "_before": F.sum("_rows").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            "_carried": F.lag("_last").over(ws),
        })
        .filter(F.col("_before").isNotNull())
        .select(F.col("_slice").alias("_at"), *[F.col(k).alias(f"_key_{k}") for k in keys], "_before", "_carried")
    )
    same = F.col("_slice") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    out = local.join(F.broadcast(repair), same, "left")
    return out.select(
        *df.columns,
        (F.col("_no") + F.coalesce("_before", F.lit(0))).alias(out_col),
        F.when(F.col("_no") == 1, F.col("_carried")).otherwise(F.col("_previous")).alias(f"previous_{col}"),
    )


def as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    version: str,
    parts: int | None = None,
) -> DataFrame:
    """Adds `version`, that column's value on the entity's last row in `versions`
    whose `since` isn't after the row's `at`. A version without `since` holds from ever;
    an entity has one version for each `since`. Rows without `at`, a key or a version get NULL.

    Versions and rows are put in one order and each row takes the last version
    before it, so an entity's rows may lie in many slices, also those of one date."""
    rows = df.withColumns({
        "_at": F.col(at), "_is_row": F.lit(True), "_spread": F.xxhash64(*df.columns),
        version: F.lit(None).cast(versions.schema[version].dataType),
    })
    known = versions.dropna(subset=list(keys)).select(
        *keys, version, F.col(since).alias("_at"), F.lit(False).alias("_is_row"), F.lit(0).cast("long").alias("_spread")
    )
    r = _slices(rows.unionByName(known, allowMissingColumns=True), keys, ["_at", "_is_row", "_spread"], parts)
    w = Window.partitionBy("_slice", *keys).orderBy("_at", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    local = r.withColumn(version, F.last(version, ignorenulls=True).over(w)).filter("_is_row")
    lasts = r.groupBy("_slice", *keys).agg(
        F.max_by(version, F.when(~F.col("_is_row"), F.struct("_at"))).alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    repair = (
        lasts.withColumn("_carried", F.last("_last", ignorenulls=True).over(ws))
        .filter(F.col("_carried").isNotNull())
        .select("_slice", *keys, "_carried")
    )
    out = local.join(F.broadcast(repair), ["_slice", *keys], "left")
    return out.select(*df.columns, F.when(F.col(at).isNotNull(), F.coalesce(version, "_carried")).alias(version))
