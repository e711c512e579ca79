"""The whole refresh: landed files -> validation -> Bronze -> Silver -> Gold ->
integrity check, resumable after a stop.

Stages run in order inside one run folder. Each stage writes its tables and
then a completion marker; a rerun with the same folder reads the tables of
completed stages back instead of recomputing them, so a refresh stopped
half-way resumes where it stopped. Every stage also cuts lineage (its
outputs are read back from storage), which keeps plans short and lets lost
executors recompute from written tables rather than from the landing zone.

The new delivery is appended to the existing Bronze history (the history
tables are read, never rewritten). A delivery that omits optional columns is
aligned by name, the missing columns being NULL; new columns are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import DATA_TYPES
from medlake.plans.bronze import LOAD_TIME, business_columns_by_type, ingest_type
from medlake.plans.catalog import gold_frames
from medlake.plans.gold import Star, integrity_check, star_relationships, write_star
from medlake.plans.landing import Landing, dataset_status
from medlake.plans.silver import PARTITIONS, clean_beneficiaries, clean_prescriptions, normalize_diagnoses, \
    normalize_procedures, unify_claims
from medlake.session import work_dir
from medlake.sources import bronze
from medlake.sources.lake import read_loads, write_table

class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a stage."""


def _done(spark: SparkSession, root: str, stage: str) -> bool:
    try:
        spark.read.parquet(f"{root}/_stages/{stage}")
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, root: str, stage: str) -> None:
    spark.range(1).select(F.lit(stage).alias("stage")).write.mode("overwrite").parquet(
        f"{root}/_stages/{stage}"
    )


def _write_read(spark: SparkSession, df: DataFrame, path: str, parts: list[str] | None = None) -> DataFrame:
    write_table(df, path, parts or [])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def refresh(
    spark: SparkSession,
    data_dir: str,
    root: str,
    load_time: dt.datetime = LOAD_TIME,
    require_passed: bool = True,
    stop_after: str | None = None,
) -> DataFrame:
    """Runs (or resumes) the refresh in `root`; returns the integrity check.

    A data type whose validation did not pass contributes no new rows, unless
    `require_passed=False`: then its valid files load and the rest go to
    quarantine. A failed integrity check is not marked complete, so it runs
    again on the next call.
    """
    land = None if _done(spark, root, "bronze") else Landing.from_dir(spark, data_dir)

    # 1. validation report and per-type status
    if not _done(spark, root, "validate"):
        report = _write_read(spark, land.report, f"{root}/validation/report")
        _write_read(spark, dataset_status(report, spark), f"{root}/validation/status")
        _mark(spark, root, "validate")
    if stop_after == "validate":
        raise RefreshStopped("validate")
    status = spark.read.parquet(f"{root}/validation/status")
    if land:
        land.report = spark.read.schema(land.report.schema).parquet(f"{root}/validation/report")

    # 2. Bronze: the new load of each data type beside the existing history
    if not _done(spark, root, "bronze"):
        passed = {r["data_type"] for r in status.filter("validation_status = 'PASSED'").select("data_type").collect()}
        columns = business_columns_by_type(land.report, land.lines)
        for t in DATA_TYPES:
            if require_passed and t not in passed:
                continue
            ingest_type(land, t, root, load_time, columns.get(t, []))
        _mark(spark, root, "bronze")
    if stop_after == "bronze":
        raise RefreshStopped("bronze")
    tables = {}
    for t in DATA_TYPES:
        history = bronze(spark, data_dir, t)
        try:
            tables[t] = history.unionByName(read_loads(spark, f"{root}/bronze/{t}"), allowMissingColumns=True)
        except AnalysisException:
            tables[t] = history

    # 3. Silver
    silver_plans = {
        "beneficiary_clean": lambda: clean_beneficiaries(tables["beneficiary"]),
        "claims_unified": lambda: unify_claims(
            {k: tables[k] for k in ("inpatient", "outpatient", "carrier")}, extra_columns=("prvdr_num",)
        ),
        "prescriptions_clean": lambda: clean_prescriptions(tables["prescription"]),
        "diagnosis_normalized": lambda: normalize_diagnoses(tables["inpatient"]),
        "procedure_normalized": lambda: normalize_procedures(tables["inpatient"]),
    }
    if not _done(spark, root, "silver"):
        for name, build in silver_plans.items():
            write_table(build(), f"{root}/silver/{name}", PARTITIONS[name])
        _mark(spark, root, "silver")
    if stop_after == "silver":
        raise RefreshStopped("silver")

    # 4. Gold, from the written Silver claims and drug events (the refresh's
    #    claims_unified carries prvdr_num for the provider dimension)
    silver = {}
    for name in ("claims_unified", "prescriptions_clean"):
        plan = silver_plans[name]()
        silver[name] = spark.read.schema(plan.schema).parquet(f"{root}/silver/{name}").select(*plan.columns)
    base = {"claims": silver["claims_unified"], "prescriptions": silver["prescriptions_clean"]}
    names = {"patients": "dim_patient", "providers": "dim_provider", "dates": "dim_date",
             "fact_claims": "fact_claims", "fact_rx": "fact_prescriptions", "summary": "patient_summary"}
    if not _done(spark, root, "gold"):
        write_star(Star(spark, tables, prebuilt=base), f"{root}/gold", with_summary=True)
        write_table(Star(spark, tables).diagnoses, f"{root}/gold/dim_diagnosis")
        _mark(spark, root, "gold")
    if stop_after == "gold":
        raise RefreshStopped("gold")
    frames = gold_frames(Star(spark, tables, prebuilt=base))  # schemas of the written tables
    gold = {table: spark.read.schema(frames[table].schema).parquet(f"{root}/gold/{key}")
            for key, table in names.items()}

    # 5. integrity check over the written star
    written = Star(spark, tables, prebuilt={
        **base,
        "patients": gold["dim_patient"], "providers": gold["dim_provider"], "dates": gold["dim_date"],
        "fact_claims": gold["fact_claims"], "fact_rx": gold["fact_prescriptions"],
    })
    if not _done(spark, root, "check"):
        _write_read(spark, integrity_check(star_relationships(written)), f"{root}/check")
        if not spark.read.parquet(f"{root}/check").filter(~F.col("passed")).isEmpty():
            return spark.read.parquet(f"{root}/check")
        _mark(spark, root, "check")
    return spark.read.parquet(f"{root}/check")


def refresh_summary(spark: SparkSession, root: str, check: DataFrame) -> DataFrame:
    """Integrity results with the validation status of each data type."""
    status = spark.read.parquet(f"{root}/validation/status")
    loads = []
    for t in DATA_TYPES:
        try:
            n = read_loads(spark, f"{root}/bronze/{t}").agg(F.count("*").alias("rows_loaded"))
        except AnalysisException:
            n = spark.range(1).select(F.lit(0).cast("long").alias("rows_loaded"))
        loads.append(n.select(F.lit(t).alias("data_type"), "rows_loaded"))
    loaded = loads[0]
    for p in loads[1:]:
        loaded = loaded.unionByName(p)
    per_type = status.join(loaded, "data_type").select(
        F.concat(F.lit("load."), F.col("data_type")).alias("item"),
        F.col("validation_status").alias("status"),
        F.col("rows_loaded").alias("value"),
    )
    checks = check.select(
        F.concat(F.lit("check."), F.col("relationship")).alias("item"),
        F.when(F.col("passed"), "PASSED").otherwise("FAILED").alias("status"),
        F.col("orphan_keys").alias("value"),
    )
    return per_type.unionByName(checks)


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, require_passed: bool = False
) -> DataFrame:
    """Runs the whole refresh and reports loads per data type and integrity checks.

    Give the `root` of a stopped run to go on with it. Valid files of a data
    type load even if others failed; `require_passed=True` holds them back."""
    root = root or work_dir(spark, "refresh")
    check = refresh(spark, data_dir, root, require_passed=require_passed)
    failed = check.filter(~F.col("passed")).count()
    if failed:
        raise RuntimeError(f"{failed} referential integrity check(s) failed")
    return refresh_summary(spark, root, check)
