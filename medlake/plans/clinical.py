"""Clinical views: inpatient stays, readmissions, episodes of care and
medication patterns.

Stays and fills are built from the latest delivered version of each claim or
drug event, so resends and corrections count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators.dedupe import latest_version
from medlake.operators.intervals import chain_episodes, followed_within
from medlake.operators.sequences import next_values, numbered
from medlake.operators.ranking import top_k
from medlake.plans.silver import clean_prescriptions, normalize_diagnoses
from medlake.functions import is_blank, parse_ymd, read_number
from medlake.sources import bronze

# Readmission window after discharge, in days.
READMIT_MIN_DAYS, READMIT_MAX_DAYS = 1, 30
# A stay longer than this many days is a long stay.
LONG_STAY_DAYS = 30
# A stay starting at most this many days after the episode's latest end joins it.
EPISODE_GAP_DAYS = 1
# A refill arriving more than this many days after the supply ran out is late.
LATE_REFILL_DAYS = 30
# Distinct products in one month that make a patient-month polypharmacy.
POLYPHARMACY_PRODUCTS = 5


def inpatient_stays(inpatient: DataFrame, *extra: str) -> DataFrame:
    """One row per inpatient claim (segment '1', latest version) with parsable
    dates and thru not before from: desynpuf_id, clm_id, prvdr_num, from_dt, thru_dt,
    payment and the extra columns."""
    # only these columns travel to the latest version
    first_segments = inpatient.filter(F.col("segment") == "1").select(
        "desynpuf_id", "clm_id", "segment", "prvdr_num", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt",
        "bronze_load_timestamp", "source_file", *extra,
    )
    latest = latest_version(first_segments, ["clm_id", "segment"])
    stays = latest.select(
        "desynpuf_id", "clm_id", "prvdr_num",
        parse_ymd("clm_from_dt").alias("from_dt"),
        parse_ymd("clm_thru_dt").alias("thru_dt"),
        read_number("clm_pmt_amt").alias("payment"),
        *extra,
    )
    return stays.filter(
        F.col("from_dt").isNotNull() & F.col("thru_dt").isNotNull()
        & (F.col("thru_dt") >= F.col("from_dt"))
    )


def readmitted_flags(stays: DataFrame, min_days: int = READMIT_MIN_DAYS,
                     max_days: int = READMIT_MAX_DAYS) -> DataFrame:
    """Each stay with `readmitted`: another stay of the patient starts 1..30 days after it ends."""
    hits = followed_within(
        stays, stays, "desynpuf_id", "clm_id", "thru_dt", "from_dt", min_days, max_days
    ).withColumn("_hit", F.lit(True))
    return stays.join(hits, "clm_id", "left").withColumn("readmitted", F.coalesce("_hit", F.lit(False))).drop("_hit")


def readmissions_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day readmission rate per institutional provider of the index stay
    (stays with a non-blank provider number)."""
    flagged = readmitted_flags(inpatient_stays(bronze(spark, data_dir, "inpatient")))
    flagged = flagged.filter(F.col("prvdr_num").isNotNull() & ~is_blank("prvdr_num"))
    out = flagged.groupBy("prvdr_num").agg(
        F.count("*").alias("discharges"), F.count_if("readmitted").alias("readmitted")
    )
    return out.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def readmissions(stays: DataFrame, min_days: int = READMIT_MIN_DAYS,
                 max_days: int = READMIT_MAX_DAYS) -> DataFrame:
    """Per discharge year: stays, readmitted stays and the readmission rate."""
    flagged = readmitted_flags(stays, min_days, max_days)
    out = flagged.groupBy(F.year("thru_dt").alias("discharge_year")).agg(
        F.count("*").alias("discharges"), F.count_if("readmitted").alias("readmitted")
    )
    return out.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def inpatient_readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day readmission rate of inpatient stays per discharge year."""
    return readmissions(inpatient_stays(bronze(spark, data_dir, "inpatient")))


def inpatient_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient stays and length-of-stay statistics per admission year."""
    stays = inpatient_stays(bronze(spark, data_dir, "inpatient")).withColumn(
        "_len", F.datediff("thru_dt", "from_dt")
    )
    return stays.groupBy(F.year("from_dt").alias("admission_year")).agg(
        F.count("*").alias("stays"),
        F.avg("_len").alias("avg_length"),
        F.max("_len").cast("int").alias("max_length"),
        F.count_if(F.col("_len") > LONG_STAY_DAYS).alias("long_stays"),
    )


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's stays chained into episodes of care."""
    stays = inpatient_stays(bronze(spark, data_dir, "inpatient"))
    chained = chain_episodes(
        stays, "desynpuf_id", "from_dt", "thru_dt", ["from_dt", "thru_dt", "clm_id"],
        gap_days=EPISODE_GAP_DAYS,
    )
    return chained.groupBy("desynpuf_id", "episode_id").agg(
        F.min("from_dt").alias("episode_start"),
        F.max("thru_dt").alias("episode_end"),
        F.count("*").alias("stays"),
        F.coalesce(F.sum("payment"), F.lit(0.0)).alias("total_payment"),
    ).drop("episode_id")


# --------------------------------------------------------------------- drugs


def drug_fills(prescription: DataFrame) -> DataFrame:
    """Latest version of each drug event, cleaned, with a service date and product."""
    # only these columns travel to the latest version
    events = prescription.select(
        "desynpuf_id", "pde_id", "srvc_dt", "prod_srvc_id", "qty_dspnsd_num", "days_suply_num", "tot_rx_cst_amt",
        "bronze_load_timestamp", "source_file",
    )
    latest = latest_version(events, ["pde_id"])
    return clean_prescriptions(latest).filter(
        F.col("srvc_dt").isNotNull() & F.col("prod_srvc_id").isNotNull()
    )


def prescription_refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and drug: fills, refills later than 30 days after the supply
    ran out, and the largest gap.

    The next fill of each (patient, product) comes from `next_values`, which
    range-partitions the fills, so one patient's many fills of one drug are
    spread over several tasks.
    """
    fills = drug_fills(bronze(spark, data_dir, "prescription"))
    nxt = next_values(fills, ["desynpuf_id", "prod_srvc_id"], ["srvc_dt", "pde_id"], ["srvc_dt"])
    gaps = nxt.withColumn(
        "_gap", F.datediff(F.col("next_srvc_dt"), F.col("srvc_dt")) - F.col("days_supply")
    )
    out = gaps.groupBy("desynpuf_id", "prod_srvc_id").agg(
        F.count("*").alias("fills"),
        F.count_if(F.col("_gap") > LATE_REFILL_DAYS).alias("late_refills"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return out.filter(F.col("fills") >= 2)


def polypharmacy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-months with five or more distinct drug products filled."""
    fills = drug_fills(bronze(spark, data_dir, "prescription")).select(
        "desynpuf_id", F.year("srvc_dt").alias("year"), F.month("srvc_dt").alias("month"),
        "prod_srvc_id",
    )
    per_product = fills.groupBy("desynpuf_id", "year", "month", "prod_srvc_id").agg(
        F.count("*").alias("_n")
    )
    out = per_product.groupBy("desynpuf_id", "year", "month").agg(
        F.count("*").alias("distinct_products"), F.sum("_n").alias("fills")
    )
    return out.filter(F.col("distinct_products") >= POLYPHARMACY_PRODUCTS)


# ----------------------------------------------------------------- diagnoses


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent pairs of diagnosis codes on one inpatient claim.

    A claim's code set is bounded by its slot columns, so the pairs of one
    claim are generated from its sorted distinct codes with array functions;
    counts are then a plain aggregation per pair.
    """
    dx = normalize_diagnoses(bronze(spark, data_dir, "inpatient"))
    codes = dx.select("desynpuf_id", "clm_id", "diagnosis_code").distinct()
    sets = codes.groupBy("desynpuf_id", "clm_id").agg(
        F.array_sort(F.collect_list("diagnosis_code")).alias("_codes")
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_codes",
                    lambda a, i: F.transform(
                        F.slice("_codes", i + 2, F.greatest(F.size("_codes") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
                    ),
                )
            )
        ).alias("_p")
    ).select("_p.code_a", "_p.code_b")
    counts = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("claims"))
    return top_k(counts, 100, [F.desc("claims"), F.asc("code_a"), F.asc("code_b")])


# ------------------------------------------------------- costs and timelines


def provider_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's inpatient payments against what its stays would cost at the
    average payment for their principal diagnosis, to find expensive providers.

    Stays are added up per provider and diagnosis first, so neither a common
    diagnosis nor a large hospital gathers its stays in one task."""
    stays = inpatient_stays(bronze(spark, data_dir, "inpatient"), "icd9_dgns_cd_1").filter(
        F.col("payment").isNotNull() & F.col("prvdr_num").isNotNull() & ~is_blank("prvdr_num")
        & (F.col("icd9_dgns_cd_1") != "")
    )
    mix = stays.groupBy("prvdr_num", "icd9_dgns_cd_1").agg(
        F.count("*").alias("_stays"), F.sum("payment").alias("_paid")
    )
    usual = mix.groupBy("icd9_dgns_cd_1").agg((F.sum("_paid") / F.sum("_stays")).alias("_mean"))
    out = mix.join(usual, "icd9_dgns_cd_1").groupBy("prvdr_num").agg(
        F.sum("_stays").alias("stays"),
        F.sum("_paid").alias("observed_payment"),
        F.sum(F.col("_stays") * F.col("_mean")).alias("expected_payment"),
    )
    index = F.when(F.col("expected_payment") > 0, F.col("observed_payment") / F.col("expected_payment"))
    return out.withColumn("cost_index", index)


# Per event type: its id column, further key columns, date and code column.
EVENTS = {
    "inpatient": ("clm_id", ["segment"], "clm_from_dt", "icd9_dgns_cd_1"),
    "outpatient": ("clm_id", ["segment"], "clm_from_dt", "icd9_dgns_cd_1"),
    "carrier": ("clm_id", [], "clm_from_dt", "icd9_dgns_cd_1"),
    "prescription": ("pde_id", [], "srvc_dt", "prod_srvc_id"),
}


def patient_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every dated claim and drug event, in one shape."""
    out = None
    for event_type, (event_id, more, date, code) in EVENTS.items():
        rows = bronze(spark, data_dir, event_type).select(
            "desynpuf_id", event_id, *more, date, code, "bronze_load_timestamp", "source_file"
        )
        events = latest_version(rows, [event_id, *more]).select(
            "desynpuf_id",
            parse_ymd(date).alias("event_date"),
            F.lit(event_type).alias("event_type"),
            F.col(event_id).alias("event_id"),
            F.col("segment") if more else F.lit(None).cast("string").alias("segment"),
            F.col(code).alias("code"),
        ).filter(F.col("event_date").isNotNull())
        out = events if out is None else out.unionByName(events)
    return out


def patient_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claims and drug fills of each patient in order of date, numbered, with
    the days since the event before; a patient with very many events is spread
    over several tasks."""
    order = ["event_date", "event_type", "event_id", "segment"]
    events = numbered(patient_events(spark, data_dir), ["desynpuf_id"], order, "event_date", "event_no")
    return events.select(
        "desynpuf_id", F.col("event_no").cast("long"), *order, "code",
        F.datediff("event_date", "previous_event_date").alias("days_since_previous"),
    )
