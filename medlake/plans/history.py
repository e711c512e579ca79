"""Beneficiary history: change-detecting versions, state moves, incremental
merge of a new load, and point-in-time snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.functions import BENEFICIARY_TRACKED
from medlake.operators.history import change_versions, merge_scd2
from medlake.plans.gold import Star
from medlake.plans.silver import AS_OF, LOAD_ORDER, beneficiary_attributes, clean_beneficiaries
from medlake.session import work_dir
from medlake.sources import bronze
from medlake.sources.lake import read_back, write_table

# Loads before this instant form the existing history in the merge job.
MERGE_CUTOFF = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
# Date of the point-in-time patient snapshot.
SNAPSHOT_DATE = dt.date(2010, 6, 30)


def beneficiary_versions(beneficiary: DataFrame) -> DataFrame:
    """Change-detecting type-2 history of the tracked beneficiary attributes."""
    tracked = [c for c in BENEFICIARY_TRACKED if c in beneficiary.columns]
    return change_versions(
        beneficiary, ["desynpuf_id"], LOAD_ORDER, tracked, "bronze_load_date"
    )


def beneficiary_change_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A beneficiary row opens a version only when a tracked attribute changed."""
    return beneficiary_versions(bronze(spark, data_dir, "beneficiary"))


def beneficiary_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions whose state of residence differs (NULL equal to NULL)."""
    v = beneficiary_versions(bronze(spark, data_dir, "beneficiary"))
    w = Window.partitionBy("desynpuf_id").orderBy("version_number")
    prev = F.lag("sp_state_code").over(w)
    has_prev = F.lag("version_number").over(w).isNotNull()
    moves = v.withColumns({"from_state": prev, "_has_prev": has_prev})
    moves = moves.filter(F.col("_has_prev") & ~F.col("from_state").eqNullSafe(F.col("sp_state_code")))
    return moves.select(
        "desynpuf_id", "version_number", "from_state",
        F.col("sp_state_code").alias("to_state"),
        F.col("effective_start_date").alias("move_date"),
    )


def beneficiary_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds history from the loads before the cutoff, writes it, then folds
    the later loads in and writes the merged history to a new location."""
    root = work_dir(spark, "history")
    bene = bronze(spark, data_dir, "beneficiary")
    cutoff = F.lit(MERGE_CUTOFF)
    earlier = bene.filter(F.col("bronze_load_timestamp") < cutoff)
    batch = bene.filter(~(F.col("bronze_load_timestamp") < cutoff))
    history_plan = clean_beneficiaries(earlier)
    write_table(history_plan, f"{root}/v1", ["is_current"])
    history = read_back(spark, f"{root}/v1", history_plan)
    merged = merge_scd2(
        history, beneficiary_attributes(batch, AS_OF), ["desynpuf_id"], LOAD_ORDER,
        "bronze_load_date",
    )
    write_table(merged, f"{root}/v2", ["is_current"])
    return read_back(spark, f"{root}/v2", history_plan)


def patient_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient version valid on the snapshot date, per beneficiary."""
    d = F.lit(SNAPSHOT_DATE)
    dim = Star.from_dir(spark, data_dir).patients
    valid = dim.filter((F.col("effective_start_date") <= d) & (d < F.col("effective_end_date")))
    return valid.select(
        "desynpuf_id", "gender", "race", "age", "sp_state_code", "bene_county_cd",
        "is_deceased", "chronic_condition_count", "effective_start_date", "effective_end_date",
    )
