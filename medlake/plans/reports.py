"""Analytic reports over Silver and Gold.

Every report is an aggregation plan. Where a report joins activity to
patients, the activity is aggregated per `desynpuf_id` first, so the join
sees one row per patient and a patient holding a large share of the rows
costs nothing extra (partial aggregation collapses it map-side). Top-k
reports use `orderBy().limit(k)` (per-task top-k, then a k-row merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.functions import CHRONIC_FLAGS, is_blank, read_number
from medlake.operators.quantiles import nearest_rank_percentiles
from medlake.operators.ranking import top_k
from medlake.plans.gold import Star, current_patients, patient_summary
from medlake.plans.silver import (
    clean_beneficiaries,
    clean_prescriptions,
    normalize_diagnoses,
    read_claim_frames,
    unify_claims,
)
from medlake.sources import bronze


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_claims(read_claim_frames(spark, data_dir))


def _prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prescriptions(bronze(spark, data_dir, "prescription"))


def _sum_or_zero(c: str, alias: str):
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(alias)


# ------------------------------------------------------------ claim payments


def payments_by_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim count and total payment per claim year and type, sorted (NULL year last).

    The claims fact keeps every unified claim row with its year, type and
    payment, so the report aggregates the unified claims directly.
    """
    out = _claims(spark, data_dir).groupBy("claim_year", "claim_type").agg(
        F.count("*").alias("claim_count"), F.sum("payment_amount").alias("total_payment")
    )
    return out.orderBy(F.asc_nulls_last("claim_year"), F.asc("claim_type"))


def payments_by_month_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim counts, payments and high-cost counts per claim type."""
    return _claims(spark, data_dir).groupBy("claim_year", "claim_month", "claim_type").agg(
        F.count("*").alias("claim_count"),
        F.sum("payment_amount").alias("total_payment"),
        F.count_if("is_high_cost").alias("high_cost_count"),
    )


def payment_rollup_year_quarter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts and payments rolled up over year > quarter > type.

    `level` tells a subtotal (0 detail, 1 per quarter, 2 per year, 3 total)
    apart from a NULL year or quarter present in the data.
    """
    claims = _claims(spark, data_dir).withColumn("claim_quarter", F.quarter("clm_from_dt"))
    out = claims.rollup("claim_year", "claim_quarter", "claim_type").agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("claim_count"),
        F.sum("payment_amount").alias("total_payment"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return out.select(
        level.cast("int").alias("level"), "claim_year", "claim_quarter", "claim_type",
        "claim_count", "total_payment",
    )


def claim_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of claim rows per claim type and duration in days (NULL its own group)."""
    return _claims(spark, data_dir).groupBy("claim_type", "claim_duration_days").agg(
        F.count("*").alias("rows")
    )


def claim_cost_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim volume and payment per state of the patient's current version;
    claims of unknown patients are left out."""
    s = Star.from_dir(spark, data_dir)
    per_patient = s.claims.groupBy("desynpuf_id").agg(
        F.count("*").alias("_rows"), F.sum("payment_amount").alias("_paid")
    )
    states = current_patients(s.patients).select("desynpuf_id", "sp_state_code")
    joined = per_patient.join(states, "desynpuf_id")
    return joined.groupBy("sp_state_code").agg(
        F.count("*").alias("patients"),
        F.sum("_rows").alias("claim_rows"),
        _sum_or_zero("_paid", "total_payment"),
    )


# Rise over the month before, as a share of it, that counts as a cost spike.
SPIKE_RATIO = 0.5


def claim_cost_trend_by_state(spark: SparkSession, data_dir: str, spike_ratio: float = SPIKE_RATIO) -> DataFrame:
    """Claim payments per state of residence and month with their change on the
    month before; `is_spike` marks a rise by more than `spike_ratio`."""
    s = Star.from_dir(spark, data_dir)
    monthly = s.claims.filter(F.col("clm_from_dt").isNotNull()).groupBy(
        "desynpuf_id", F.year("clm_from_dt").alias("year"), F.month("clm_from_dt").alias("month")
    ).agg(F.sum("payment_amount").alias("_paid"))
    states = current_patients(s.patients).select("desynpuf_id", "sp_state_code")
    out = monthly.join(states, "desynpuf_id").groupBy("sp_state_code", "year", "month").agg(
        _sum_or_zero("_paid", "total_payment")
    )
    # one row per state and month: a window over a state stays small
    w = Window.partitionBy("sp_state_code").orderBy("year", "month")
    month_no = F.col("year") * 12 + F.col("month")
    previous = F.when(F.lag(month_no).over(w) == month_no - 1, F.lag("total_payment").over(w))
    out = out.withColumn("previous_payment", previous).withColumn(
        "payment_change", F.round(F.col("total_payment") - F.col("previous_payment"), 2)
    )
    ratio = F.when(F.col("previous_payment") > 0, F.col("payment_change") / F.col("previous_payment"))
    return out.withColumn("change_ratio", ratio).withColumn(
        "is_spike", F.coalesce(F.col("change_ratio") > spike_ratio, F.lit(False))
    )


def primary_diagnosis_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient claim rows and payment per principal (first-slot) diagnosis code."""
    ip = bronze(spark, data_dir, "inpatient")
    rows = ip.filter(F.col("icd9_dgns_cd_1").isNotNull() & (F.col("icd9_dgns_cd_1") != ""))
    rows = rows.select(
        F.col("icd9_dgns_cd_1").alias("diagnosis_code"),
        read_number("clm_pmt_amt").alias("_pay"),
    )
    return rows.groupBy("diagnosis_code").agg(
        F.count("*").alias("claim_rows"),
        _sum_or_zero("_pay", "total_payment"),
        F.avg("_pay").alias("avg_payment"),
    )


def top_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent inpatient diagnosis codes (exact text)."""
    dx = normalize_diagnoses(bronze(spark, data_dir, "inpatient"))
    per_claim = dx.groupBy("diagnosis_code", "desynpuf_id", "clm_id").agg(F.count("*").alias("_n"))
    per_code = per_claim.groupBy("diagnosis_code").agg(
        F.sum("_n").alias("occurrences"), F.count("*").alias("claims")
    )
    return top_k(per_code, 20, [F.desc("occurrences"), F.asc("diagnosis_code")])


# ----------------------------------------------------------------- providers


def provider_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per institutional provider: claim rows, distinct claims and patients, payment."""
    frames = read_claim_frames(spark, data_dir)
    cols = ["prvdr_num", "desynpuf_id", "clm_id", "clm_pmt_amt"]
    rows = frames["inpatient"].select(*cols).unionByName(frames["outpatient"].select(*cols))
    rows = rows.filter(F.col("prvdr_num").isNotNull() & ~is_blank("prvdr_num"))
    rows = rows.withColumn("_pay", read_number("clm_pmt_amt"))
    # Exact distinct counts via two-level aggregation: the first level collapses
    # each (provider, claim, patient) map-side, so a hot provider never holds
    # its rows in one task.
    lvl1 = rows.groupBy("prvdr_num", "clm_id", "desynpuf_id").agg(
        F.count("*").alias("_n"), F.sum("_pay").alias("_paid")
    )
    return lvl1.groupBy("prvdr_num").agg(
        F.sum("_n").alias("claim_rows"),
        F.count_distinct("clm_id").alias("distinct_claims"),
        F.count_distinct("desynpuf_id").alias("patients"),
        _sum_or_zero("_paid", "total_payment"),
    )


def top_providers_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten institutional providers with the largest total payment."""
    vol = provider_claim_volume(spark, data_dir).select(
        "prvdr_num", "claim_rows", "patients", "total_payment"
    )
    return top_k(vol, 10, [F.desc("total_payment"), F.asc("prvdr_num")])


def carrier_physician_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performing physician on carrier claims: rows, patients, line payment."""
    car = bronze(spark, data_dir, "carrier").filter(F.col("prf_physn_npi").isNotNull())
    lvl1 = car.groupBy("prf_physn_npi", "desynpuf_id").agg(
        F.count("*").alias("_n"), F.sum(read_number("line_nch_pmt_amt_1")).alias("_paid")
    )
    return lvl1.groupBy("prf_physn_npi").agg(
        F.sum("_n").alias("claim_rows"),
        F.count("*").alias("patients"),
        _sum_or_zero("_paid", "total_line_payment"),
    )


# --------------------------------------------------------------------- drugs


def drug_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug product: fills, patients, total cost and average cost per day."""
    rx = _prescriptions(spark, data_dir).filter(F.col("prod_srvc_id").isNotNull())
    lvl1 = rx.groupBy("prod_srvc_id", "desynpuf_id").agg(
        F.count("*").alias("_n"),
        F.sum("total_cost").alias("_cost"),
        F.sum("cost_per_day").alias("_cpd"),
    )
    out = lvl1.groupBy("prod_srvc_id").agg(
        F.sum("_n").alias("fills"),
        F.count("*").alias("patients"),
        _sum_or_zero("_cost", "total_cost"),
        F.sum("_cpd").alias("_cpd"),
    )
    return out.select(
        "prod_srvc_id", "fills", "patients", "total_cost",
        (F.col("_cpd") / F.col("fills")).alias("avg_cost_per_day"),
    )


def top_drugs_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty-five drug products with the largest total cost."""
    prod = drug_cost_by_product(spark, data_dir).select(
        "prod_srvc_id", "fills", "patients", "total_cost"
    )
    return top_k(prod, 25, [F.desc("total_cost"), F.asc("prod_srvc_id")])


def patient_drug_spend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and service year: fills, drug cost and patient-paid amount."""
    return _prescriptions(spark, data_dir).groupBy("desynpuf_id", "prescription_year").agg(
        F.count("*").alias("fills"),
        _sum_or_zero("total_cost", "total_cost"),
        _sum_or_zero("patient_pay", "patient_pay"),
    )


def cost_per_day_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of cost per day per year."""
    rx = _prescriptions(spark, data_dir).filter(
        (F.col("cost_per_day") > 0) & F.col("prescription_year").isNotNull()
    )
    return nearest_rank_percentiles(
        rx, ["prescription_year"], "cost_per_day", [50, 90, 99], ["p50", "p90", "p99"],
        count_col="fills",
    )


# ------------------------------------------------------------------ patients


def patient_yearly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and year: payments per claim type, drug cost and their total."""
    claims = _claims(spark, data_dir).filter(F.col("claim_year").isNotNull()).select(
        "desynpuf_id", F.col("claim_year").alias("year"),
        *[
            F.when(F.col("claim_type") == t, F.col("payment_amount")).alias(f"_{t}")
            for t in ("inpatient", "outpatient", "carrier")
        ],
        F.lit(None).cast("double").alias("_rx"),
    )
    rx = _prescriptions(spark, data_dir).filter(F.col("prescription_year").isNotNull()).select(
        "desynpuf_id", F.col("prescription_year").alias("year"),
        *[F.lit(None).cast("double").alias(f"_{t}") for t in ("inpatient", "outpatient", "carrier")],
        F.col("total_cost").alias("_rx"),
    )
    out = claims.unionByName(rx).groupBy("desynpuf_id", "year").agg(
        _sum_or_zero("_inpatient", "inpatient_cost"),
        _sum_or_zero("_outpatient", "outpatient_cost"),
        _sum_or_zero("_carrier", "carrier_cost"),
        _sum_or_zero("_rx", "rx_cost"),
    )
    return out.withColumn(
        "total_cost",
        F.col("inpatient_cost") + F.col("outpatient_cost") + F.col("carrier_cost") + F.col("rx_cost"),
    )


def high_cost_patients_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred current patients with the highest total healthcare cost."""
    summary = Star.from_dir(spark, data_dir).summary.select(
        "desynpuf_id", "claim_cost", "rx_cost", "total_healthcare_cost"
    )
    return top_k(summary, 100, [F.desc("total_healthcare_cost"), F.asc("desynpuf_id")])


def _current_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients' demographics beside their summary, built from one
    patient dimension (the summary carries the demographic columns)."""
    s = Star.from_dir(spark, data_dir)
    keep = ("gender", "age", "is_deceased", "bene_esrd_ind", "chronic_condition_count")
    return patient_summary(s.patients, s.claims, s.prescriptions, keep=keep)


def cost_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient count and average total healthcare cost per gender (current patients)."""
    return _current_with_summary(spark, data_dir).groupBy("gender").agg(
        F.count("*").alias("patient_count"), F.avg("total_healthcare_cost").alias("avg_cost")
    )


def age_band_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients, average total cost and deceased count per age band."""
    band = (
        F.when(F.col("age").isNull(), "unknown")
        .when(F.col("age") < 65, "under_65")
        .when(F.col("age") < 75, "65_74")
        .when(F.col("age") < 85, "75_84")
        .otherwise("85_plus")
    )
    return _current_with_summary(spark, data_dir).withColumn("age_band", band).groupBy(
        "age_band"
    ).agg(
        F.count("*").alias("patients"),
        F.avg("total_healthcare_cost").alias("avg_total_cost"),
        F.count_if("is_deceased").alias("deceased"),
    )


def cost_by_chronic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients and their average costs by number of chronic conditions."""
    return _current_with_summary(spark, data_dir).groupBy("chronic_condition_count").agg(
        F.count("*").alias("patients"),
        F.avg("total_healthcare_cost").alias("avg_total_cost"),
        F.avg("claim_cost").alias("avg_claim_cost"),
        F.avg("rx_cost").alias("avg_rx_cost"),
    )


def esrd_patient_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients and average costs by end-stage renal disease indicator."""
    return _current_with_summary(spark, data_dir).groupBy("bene_esrd_ind").agg(
        F.count("*").alias("patients"),
        F.avg("total_healthcare_cost").alias("avg_total_cost"),
        F.avg("claim_cost").alias("avg_claim_cost"),
        F.avg("rx_cost").alias("avg_rx_cost"),
    )


def chronic_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current beneficiaries with each chronic condition, per state."""
    cur = clean_beneficiaries(bronze(spark, data_dir, "beneficiary")).filter("is_current")
    flags = [c for c in CHRONIC_FLAGS if c in cur.columns]
    long = cur.select(
        "sp_state_code",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("condition"), (F.col(c) == "1").alias("has")) for c in flags])
        ).alias("_f"),
    ).select("sp_state_code", "_f.condition", "_f.has")
    out = long.groupBy("sp_state_code", "condition").agg(
        F.count("*").alias("patients"), F.count_if(F.coalesce("has", F.lit(False))).alias("with_condition")
    )
    return out.withColumn("share", F.col("with_condition") / F.col("patients"))


def claims_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows whose service started after the patient's recorded death date."""
    deaths = (
        clean_beneficiaries(bronze(spark, data_dir, "beneficiary"))
        .filter(F.col("is_current") & F.col("bene_death_dt").isNotNull())
        .select(F.col("desynpuf_id").alias("_id"), F.col("bene_death_dt").alias("death_date"))
    )
    claims = _claims(spark, data_dir)
    joined = claims.join(
        deaths, (F.col("desynpuf_id") == F.col("_id")) & (F.col("clm_from_dt") > F.col("death_date"))
    )
    return joined.select(
        "desynpuf_id", "clm_id", "claim_type", "clm_from_dt", "payment_amount", "death_date"
    )


def patient_activity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per beneficiary id seen in any activity table: row counts per table side by side."""
    kinds = ["inpatient", "outpatient", "carrier", "prescription"]
    tagged = None
    for k in kinds:
        part = bronze(spark, data_dir, k).select("desynpuf_id", F.lit(k).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("desynpuf_id").agg(
        *[F.count_if(F.col("_src") == k).alias(f"{k}_rows") for k in kinds]
    )


def monthly_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with any claim or drug event per calendar month of service."""
    c = _claims(spark, data_dir).filter(F.col("clm_from_dt").isNotNull()).select(
        F.year("clm_from_dt").alias("year"), F.month("clm_from_dt").alias("month"),
        "desynpuf_id", F.lit(True).alias("_c"), F.lit(False).alias("_r"),
    )
    r = _prescriptions(spark, data_dir).filter(F.col("srvc_dt").isNotNull()).select(
        F.year("srvc_dt").alias("year"), F.month("srvc_dt").alias("month"),
        "desynpuf_id", F.lit(False).alias("_c"), F.lit(True).alias("_r"),
    )
    per_patient = c.unionByName(r).groupBy("year", "month", "desynpuf_id").agg(
        F.max("_c").alias("_c"), F.max("_r").alias("_r")
    )
    return per_patient.groupBy("year", "month").agg(
        F.count("*").alias("active_patients"),
        F.count_if("_c").alias("claim_patients"),
        F.count_if("_r").alias("rx_patients"),
    )
