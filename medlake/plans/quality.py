"""Data quality of the Bronze tables: duplicates, latest versions, blank and
orphan profiles, date anomalies and late arrivals.

All checks are aggregations. Joins against the beneficiary table happen after
activity is aggregated per id, so hot ids are collapsed map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import is_blank, parse_ymd
from medlake.operators.dedupe import AUDIT_COLUMNS, business_columns, exact_dedupe, latest_version
from medlake.sources import CLAIM_TYPES, bronze

ACTIVITY_SOURCES = ["inpatient", "outpatient", "carrier", "prescription"]
DATE_ANOMALIES = [
    "from_missing", "from_unparseable", "thru_missing", "thru_unparseable", "thru_before_from",
]
# Days between service end and load beyond which a row arrived late.
LATE_AFTER_DAYS = 365


def bronze_exact_dedupe_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient rows with repeats inside one load removed (smallest source file kept)."""
    return exact_dedupe(bronze(spark, data_dir, "inpatient"))


def claim_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each outpatient claim segment."""
    return latest_version(bronze(spark, data_dir, "outpatient"), ["clm_id", "segment"])


def prescription_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each drug event."""
    return latest_version(bronze(spark, data_dir, "prescription"), ["pde_id"])


def blank_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank (empty or white-space) values, distinct values.

    The table is unpivoted to (column, value) text pairs and counted per pair
    first, so a value repeated across many rows (a hot NULL, a constant audit
    value) is collapsed map-side before the per-column totals.
    """
    cells = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in df.columns
            ])
        ).alias("_c")
    ).select("_c.column_name", "_c.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_values"),
        F.coalesce(F.sum(F.when(is_blank("value"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("blank_values"),
        F.count("value").alias("distinct_values"),
    )


def column_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and distinct-value profile of every column of the outpatient table."""
    return blank_profile(bronze(spark, data_dir, "outpatient"))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity source: rows, rows of unknown beneficiaries, distinct unknown ids."""
    known = bronze(spark, data_dir, "beneficiary").select("desynpuf_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    per_id = None
    for s in ACTIVITY_SOURCES:
        part = bronze(spark, data_dir, s).groupBy("desynpuf_id").agg(F.count("*").alias("_n"))
        part = part.withColumn("source", F.lit(s))
        per_id = part if per_id is None else per_id.unionByName(part)
    flagged = per_id.join(known, "desynpuf_id", "left")
    orphan = F.col("_known").isNull()
    counts = flagged.groupBy("source").agg(
        F.sum("_n").alias("total_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"),
    )
    sources = spark.createDataFrame([(s,) for s in ACTIVITY_SOURCES], "source string")
    out = sources.join(counts, "source", "left")
    return out.select(
        "source",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_rows", "orphan_rows", "orphan_ids")],
    )


def duplicate_report(df: DataFrame, claim_type: str, keys: list[str]) -> DataFrame:
    """Keys held by two or more rows: row count, distinct business contents, files."""
    biz = business_columns(df, AUDIT_COLUMNS)
    seg = F.col("segment") if "segment" in keys else F.lit(None).cast("string")
    per_content = df.groupBy(*keys, F.struct(*biz).alias("_content"), "source_file").agg(
        F.count("*").alias("_n")
    )
    out = per_content.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("_content").alias("versions"),
        F.count_distinct("source_file").alias("files"),
    ).filter(F.col("row_count") >= 2)
    out = out.withColumn("segment", seg) if "segment" not in keys else out
    return out.select(
        F.lit(claim_type).alias("claim_type"), "clm_id", "segment", "row_count", "versions", "files"
    )


def duplicate_claim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims delivered more than once, with their distinct contents and files."""
    parts = [
        duplicate_report(bronze(spark, data_dir, "inpatient"), "inpatient", ["clm_id", "segment"]),
        duplicate_report(bronze(spark, data_dir, "outpatient"), "outpatient", ["clm_id", "segment"]),
        duplicate_report(bronze(spark, data_dir, "carrier"), "carrier", ["clm_id"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def claim_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per claim type with missing, unparseable or inverted service dates;
    all fifteen (type, anomaly) rows appear."""
    counts = None
    for t in CLAIM_TYPES:
        df = bronze(spark, data_dir, t)
        frm, thru = F.col("clm_from_dt"), F.col("clm_thru_dt")
        pf, pt = parse_ymd(frm), parse_ymd(thru)
        missing_f = frm.isNull() | (frm == "")
        missing_t = thru.isNull() | (thru == "")
        flags = {
            "from_missing": missing_f,
            "from_unparseable": ~missing_f & pf.isNull(),
            "thru_missing": missing_t,
            "thru_unparseable": ~missing_t & pt.isNull(),
            "thru_before_from": pt < pf,
        }
        agg = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in flags.items()])
        agg = agg.withColumn("claim_type", F.lit(t))
        counts = agg if counts is None else counts.unionByName(agg)
    long = counts.select(
        "claim_type",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("anomaly"), F.col(a).alias("rows")) for a in DATE_ANOMALIES])
        ).alias("_a"),
    )
    return long.select("claim_type", "_a.anomaly", "_a.rows")


def late_arriving_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim type and service year: rows, rows loaded over a year after the
    service ended, and the largest lag."""
    parts = []
    for t in CLAIM_TYPES:
        df = bronze(spark, data_dir, t)
        parts.append(df.select(F.lit(t).alias("claim_type"), parse_ymd("clm_thru_dt").alias("_end"),
                               "bronze_load_date"))
    rx = bronze(spark, data_dir, "prescription")
    parts.append(rx.select(F.lit("prescription").alias("claim_type"), parse_ymd("srvc_dt").alias("_end"),
                           "bronze_load_date"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(F.col("_end").isNotNull()).withColumn(
        "_lag", F.datediff("bronze_load_date", "_end")
    )
    return rows.groupBy("claim_type", F.year("_end").alias("service_year")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_lag") > LATE_AFTER_DAYS).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
