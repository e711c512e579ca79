"""Silver layer: typed, standardised tables refined from Bronze.

- `clean_beneficiaries`: parsed dates, age, decoded demographics, chronic
  condition count and a type-2 validity interval per load (`beneficiary_clean`).
- `unify_claims`: the three claim types standardised to one shape and stacked,
  repeats kept, with a high-cost flag (`claims_unified`).
- `clean_prescriptions`: typed quantities and money and cost per day
  (`prescriptions_clean`).
- `normalize_diagnoses` / `normalize_procedures`: numbered code columns
  unpivoted to one row per filled slot.

Each builder is a pure DataFrame -> DataFrame function; `run_silver` writes the
five tables in their partition layouts. Only the beneficiary history shuffles
(one exchange on `desynpuf_id`); everything else is a narrow projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import (
    CHRONIC_FLAGS,
    count_flags,
    decode_gender,
    decode_race,
    parse_ymd,
    read_int,
    read_number,
)
from medlake.operators.history import scd2
from medlake.operators.unpivot import unpivot_slots
from medlake.sources import bronze, read_optional
from medlake.sources.lake import write_and_read
from medlake.session import work_dir

# Age is measured to this date in the published tables (the run date of the refresh).
AS_OF = dt.date(2011, 1, 1)
# Payment strictly above this amount marks a claim as high cost.
HIGH_COST_THRESHOLD = 10000.0
# Delivery order of loads: load time, then source file name.
LOAD_ORDER = ["bronze_load_timestamp", "source_file"]

PARTITIONS = {
    "beneficiary_clean": ["is_current"],
    "claims_unified": ["claim_year", "claim_type"],
    "prescriptions_clean": ["prescription_year", "prescription_month"],
    "diagnosis_normalized": ["diagnosis_sequence"],
    "procedure_normalized": ["procedure_sequence"],
}

UNIFIED_COLUMNS = [
    "desynpuf_id", "clm_id", "clm_from_dt", "clm_thru_dt", "claim_type",
    "claim_duration_days", "claim_year", "claim_month", "payment_amount",
    "bronze_load_timestamp", "is_high_cost",
]


# ---------------------------------------------------------------- beneficiaries


def beneficiary_attributes(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Row-level cleaning: dates, age, deceased flag, decoded codes, flag count."""
    cols = set(df.columns)
    out = df
    for c in ("bene_birth_dt", "bene_death_dt"):
        if c in cols:
            out = out.withColumn(c, parse_ymd(c))
    birth = F.col("bene_birth_dt") if "bene_birth_dt" in cols else F.lit(None).cast("date")
    death = F.col("bene_death_dt") if "bene_death_dt" in cols else F.lit(None).cast("date")
    return out.withColumns(
        {
            "age": F.floor(F.datediff(F.lit(as_of), birth) / F.lit(365.25)).cast("long"),
            "is_deceased": death.isNotNull(),
            "gender": decode_gender(
                "bene_sex_ident_cd" if "bene_sex_ident_cd" in cols else F.lit(None)
            ),
            "race": decode_race("bene_race_cd" if "bene_race_cd" in cols else F.lit(None)),
            "chronic_condition_count": count_flags(CHRONIC_FLAGS, cols),
        }
    )


def clean_beneficiaries(df: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """`beneficiary_clean`: every Bronze row, cleaned, as one SCD2 version.

    Rows are cleaned after the history is built, so that its shuffles carry the
    delivered columns only."""
    versions = scd2(df, keys=["desynpuf_id"], order_by=LOAD_ORDER, effective_col="bronze_load_date")
    cleaned = beneficiary_attributes(versions, as_of)
    validity = [c for c in versions.columns if c not in df.columns]
    return cleaned.select(*[c for c in cleaned.columns if c not in validity], *validity)


# ---------------------------------------------------------------------- claims


def standardize_claims(df: DataFrame, claim_type: str) -> DataFrame:
    """Parsed dates, duration, period columns, payment and claim type.

    A table without `clm_pmt_amt` (carrier) pays 0.0 on every row; a NULL or
    non-numeric amount stays NULL.
    """
    payment = read_number("clm_pmt_amt") if "clm_pmt_amt" in df.columns else F.lit(0.0)
    frm, thru = parse_ymd("clm_from_dt"), parse_ymd("clm_thru_dt")
    out = df.withColumns({"clm_from_dt": frm, "clm_thru_dt": thru})
    return out.withColumns(
        {
            "claim_type": F.lit(claim_type),
            "claim_duration_days": (F.datediff("clm_thru_dt", "clm_from_dt") + 1).cast("int"),
            "claim_year": F.year("clm_from_dt"),
            "claim_month": F.month("clm_from_dt"),
            "claim_quarter": F.quarter("clm_from_dt"),
            "payment_amount": payment.cast("double"),
        }
    )


def flag_high_cost(df: DataFrame, threshold: float = HIGH_COST_THRESHOLD) -> DataFrame:
    return df.withColumn(
        "is_high_cost", F.coalesce(F.col("payment_amount") > threshold, F.lit(False))
    )


def unify_claims(
    frames: dict[str, DataFrame | None], extra_columns: tuple[str, ...] = ()
) -> DataFrame | None:
    """`claims_unified`: each available claim type standardised and stacked,
    repeats kept. `extra_columns` are carried when a type has them (NULL otherwise).
    Returns None when no claim table is available."""
    parts = []
    for claim_type, df in frames.items():
        if df is None:
            continue
        std = standardize_claims(df, claim_type)
        extras = [
            (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
            for c in extra_columns
        ]
        parts.append(
            flag_high_cost(
                std.select(*[c for c in UNIFIED_COLUMNS if c != "is_high_cost"], *extras)
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*UNIFIED_COLUMNS, *extra_columns)


def read_claim_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    return {t: read_optional(spark, data_dir, f"bronze_{t}") for t in
            ("inpatient", "outpatient", "carrier")}


# --------------------------------------------------------------- prescriptions


def cost_per_day(cost: str, days: str):
    return F.when(
        (F.col(days) > 0) & (F.col(cost) > 0), F.col(cost) / F.col(days)
    ).otherwise(F.lit(0.0))


def clean_prescriptions(df: DataFrame) -> DataFrame:
    """`prescriptions_clean`: all input columns, typed measures and cost per day."""
    cols = set(df.columns)
    pay_raw = F.col("ptnt_pay_amt") if "ptnt_pay_amt" in cols else F.lit(None).cast("string")
    out = df.withColumn("srvc_dt", parse_ymd("srvc_dt"))
    out = out.withColumns(
        {
            "prescription_year": F.year("srvc_dt"),
            "prescription_month": F.month("srvc_dt"),
            "qty_dispensed": read_int("qty_dspnsd_num"),
            "days_supply": read_int("days_suply_num"),
            "total_cost": read_number("tot_rx_cst_amt"),
            "patient_pay": F.when(pay_raw.isNull(), F.lit(0.0)).otherwise(read_number(pay_raw)),
        }
    )
    return out.withColumn("cost_per_day", cost_per_day("total_cost", "days_supply"))


# ------------------------------------------------------------------ code slots


def normalize_diagnoses(inpatient: DataFrame) -> DataFrame:
    """`diagnosis_normalized`: one row per filled `icd9_dgns_cd_<n>` slot."""
    base = inpatient.withColumn("clm_from_dt", parse_ymd("clm_from_dt"))
    return unpivot_slots(
        base, "icd9_dgns_cd_", "diagnosis_code", "diagnosis_sequence",
        ["desynpuf_id", "clm_id", "clm_from_dt"],
    )


def normalize_procedures(inpatient: DataFrame) -> DataFrame:
    """`procedure_normalized`: one row per filled `icd9_prcdr_cd_<n>` slot."""
    base = inpatient.withColumn("clm_from_dt", parse_ymd("clm_from_dt"))
    return unpivot_slots(
        base, "icd9_prcdr_cd_", "procedure_code", "procedure_sequence",
        ["desynpuf_id", "clm_id", "clm_from_dt"],
    )


# ------------------------------------------------------------------ silver run


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    """The five Silver tables as plans; a missing input skips only its outputs."""
    bene = read_optional(spark, data_dir, "bronze_beneficiary")
    rx = read_optional(spark, data_dir, "bronze_prescription")
    frames = read_claim_frames(spark, data_dir)
    inpatient = frames["inpatient"]
    return {
        "beneficiary_clean": clean_beneficiaries(bene) if bene is not None else None,
        "claims_unified": unify_claims(frames),
        "prescriptions_clean": clean_prescriptions(rx) if rx is not None else None,
        "diagnosis_normalized": normalize_diagnoses(inpatient) if inpatient is not None else None,
        "procedure_normalized": normalize_procedures(inpatient) if inpatient is not None else None,
    }


def write_silver_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Writes one Silver table in its partition layout and returns it as written."""
    return write_and_read(spark, df, f"{root}/{name}", PARTITIONS[name])


# ------------------------------------------------------ jobs over a data folder


def silver_beneficiary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_beneficiaries(bronze(spark, data_dir, "beneficiary"))
    return write_silver_table(spark, "beneficiary_clean", df, work_dir(spark, "silver"))


def silver_claims_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    df = unify_claims(read_claim_frames(spark, data_dir))
    return write_silver_table(spark, "claims_unified", df, work_dir(spark, "silver"))


def silver_prescriptions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_prescriptions(bronze(spark, data_dir, "prescription"))
    return write_silver_table(spark, "prescriptions_clean", df, work_dir(spark, "silver"))


def silver_diagnosis_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    df = normalize_diagnoses(bronze(spark, data_dir, "inpatient"))
    return write_silver_table(spark, "diagnosis_normalized", df, work_dir(spark, "silver"))


def silver_procedure_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    df = normalize_procedures(bronze(spark, data_dir, "inpatient"))
    return write_silver_table(spark, "procedure_normalized", df, work_dir(spark, "silver"))


BRONZE_INPUTS = ["beneficiary", "inpatient", "outpatient", "carrier", "prescription"]


def run_silver(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame | None]:
    """Writes every Silver table that its inputs allow; returns them as written."""
    out = {}
    for name, df in silver_tables(spark, data_dir).items():
        out[name] = None if df is None else write_silver_table(spark, name, df, root)
    return out


def silver_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit summary of a Silver run: row counts of its five inputs and five
    outputs. A missing input counts 0 and the outputs needing it count 0."""
    written = run_silver(spark, data_dir, work_dir(spark, "silver"))
    parts = []
    for kind in BRONZE_INPUTS:
        df = read_optional(spark, data_dir, f"bronze_{kind}")
        parts.append(("bronze_" + kind, "bronze", df))
    for name, df in written.items():
        parts.append((name, "silver", df))
    counts = []
    for name, layer, df in parts:
        if df is None:
            counts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(layer).alias("layer"),
                    F.lit(0).cast("long").alias("row_count"),
                )
            )
        else:
            counts.append(
                df.select(F.lit(1).alias("_one")).agg(F.count("*").alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count"
                )
            )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
