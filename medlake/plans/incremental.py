"""Silver and Gold brought up to date from new Bronze loads alone.

`refresh` takes Bronze rows, leaves out loads taken in before, and folds the rest
into the published tables. The first call builds them. What each table costs:

- Claims, drug events and codes in Silver, and both facts in Gold, gain a segment.
- Histories rebuild only the patients that the new loads carry.
- Counts per provider, diagnosis and patient are added up. Activity is kept for
  every patient id, so a beneficiary who arrives late finds earlier claims.
- Earlier fact rows are rewritten only if a patient's current version changed,
  because they carry its key. This also merges the facts' segments into one.

Earlier Bronze rows are never read. All tables change in one snapshot, which also
records the loads, so that a run may stop anywhere and simply be started again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators.history import merge_scd2
from medlake.plans import gold, silver
from medlake.plans.catalog import GOLD_PARTITIONS
from medlake.sources.snapshots import Snapshots

ACTIVITY = ["claim_count", "claim_cost", "rx_count", "rx_cost"]


def new_loads(bronze: dict[str, DataFrame], taken_in: dict[str, list[int]]) -> dict[str, list[int]]:
    """Load times (microseconds) among the given rows that aren't in `taken_in`.
    One value per load comes back, read from the load time column only."""
    times = reduce(DataFrame.unionByName, [
        df.select(F.lit(kind).alias("kind"), F.unix_micros("bronze_load_timestamp").alias("at"))
        for kind, df in bronze.items()
    ])
    found: dict[str, list[int]] = {kind: [] for kind in bronze}
    for row in times.distinct().collect():
        if row["at"] not in taken_in.get(row["kind"], []):
            found[row["kind"]].append(row["at"])
    return found


def _stacked(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


def _added_up(old: DataFrame | None, new: DataFrame, measures: list[str]) -> DataFrame:
    """Old and new totals per key; the keys are all columns but the measures."""
    keys = [c for c in new.columns if c not in measures]
    return _stacked(old, new).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).select(*new.columns)


def merged_patients(old: DataFrame | None, beneficiary: DataFrame) -> DataFrame:
    """`dim_patient` with the versions of new loads folded in."""
    new = gold.dim_patient(beneficiary)
    if old is None:
        return new
    # A version starts on its load date.
    dated = [df.withColumn("bronze_load_date", F.col("effective_start_date")) for df in (old, new)]
    merged = merge_scd2(dated[0], dated[1], ["desynpuf_id"], silver.LOAD_ORDER, "bronze_load_date")
    return merged.select(*gold.PATIENT_COLUMNS)


def activity(claims: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Claim and drug counts and costs per patient id, known patient or not."""
    zero = F.lit(0).cast("long")
    rows = claims.select(
        "desynpuf_id", F.lit(1).cast("long").alias("claim_count"), F.col("payment_amount").alias("claim_cost"),
        zero.alias("rx_count"), F.lit(0.0).alias("rx_cost"),
    ).unionByName(prescriptions.select(
        "desynpuf_id", zero.alias("claim_count"), F.lit(0.0).alias("claim_cost"),
        F.lit(1).cast("long").alias("rx_count"), F.col("total_cost").alias("rx_cost"),
    ))
    return rows.groupBy("desynpuf_id").agg(*[F.sum(m).alias(m) for m in ACTIVITY])


def summary(patients: DataFrame, totals: DataFrame) -> DataFrame:
    """`patient_summary` from totals per patient id."""
    current = gold.current_patients(patients).select("patient_key", "desynpuf_id")
    filled = [F.coalesce(m, F.lit(0)).cast(totals.schema[m].dataType).alias(m) for m in ACTIVITY]
    out = current.join(totals, "desynpuf_id", "left").select("patient_key", "desynpuf_id", *filled)
    return out.withColumn("total_healthcare_cost", F.col("claim_cost") + F.col("rx_cost"))


def rekeyed(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows pointing to their patients' current versions in `keys`."""
    joined = fact.join(keys.withColumnRenamed("patient_key", "_key"), "desynpuf_id", "left")
    found = joined.withColumn("patient_key", F.coalesce("_key", "patient_key"))
    return found.withColumn("patient_found", F.col("patient_key").isNotNull()).select(*fact.columns)


def _refresh_silver(tables: Snapshots, rows: dict[str, DataFrame]) -> None:
    added = {
        "claims_unified": silver.unify_claims({t: rows[t] for t in ("inpatient", "outpatient", "carrier")}),
        "prescriptions_clean": silver.clean_prescriptions(rows["prescription"]),
        "diagnosis_normalized": silver.normalize_diagnoses(rows["inpatient"]),
        "procedure_normalized": silver.normalize_procedures(rows["inpatient"]),
    }
    for name, df in added.items():
        tables.append(name, df, silver.PARTITIONS[name])
    old, new = tables.read("beneficiary_clean"), silver.beneficiary_attributes(rows["beneficiary"])
    if old is None:
        history = silver.clean_beneficiaries(rows["beneficiary"])
    else:
        history = merge_scd2(old, new, ["desynpuf_id"], silver.LOAD_ORDER, "bronze_load_date")
    tables.replace("beneficiary_clean", history, silver.PARTITIONS["beneficiary_clean"])


def _refresh_gold(tables: Snapshots, rows: dict[str, DataFrame]) -> None:
    star = gold.Star(tables.spark, rows)
    old_patients = tables.read("dim_patient")
    patients = tables.replace("dim_patient", merged_patients(old_patients, rows["beneficiary"]))
    tables.replace("dim_provider", _added_up(tables.read("dim_provider"), star.providers, ["claim_rows"]))
    tables.replace("dim_diagnosis", _added_up(tables.read("dim_diagnosis"), star.diagnoses, ["occurrences"]))
    known_days, service_days = tables.read("dim_date"), gold.service_dates(star.claims, star.prescriptions)
    if known_days is not None:
        service_days = service_days.unionByName(known_days.select(F.col("full_date").alias("d")))
    tables.replace("dim_date", gold.calendar(service_days))

    if old_patients is not None:
        keys = ["desynpuf_id", "patient_key"]
        current, before = (gold.current_patients(df).select(*keys) for df in (patients, old_patients))
        changed = current.join(before, keys, "left_anti")
        if not changed.isEmpty():
            for name in ("fact_claims", "fact_prescriptions"):
                tables.replace(name, rekeyed(tables.read(name), changed), GOLD_PARTITIONS[name])
    tables.append("fact_claims", gold.fact_claims(star.claims, patients), GOLD_PARTITIONS["fact_claims"])
    tables.append(
        "fact_prescriptions", gold.fact_prescriptions(star.prescriptions, patients), GOLD_PARTITIONS["fact_prescriptions"]
    )
    totals = _added_up(tables.read("patient_activity"), activity(star.claims, star.prescriptions), ACTIVITY)
    tables.replace("patient_summary", summary(patients, tables.replace("patient_activity", totals)))


def refresh(spark: SparkSession, bronze: dict[str, DataFrame], root: str) -> Snapshots:
    """Takes the loads among the given Bronze rows (by kind of data, all five) into
    the tables below `root`, each load once, and returns the tables."""
    tables = Snapshots(spark, root)
    found = new_loads(bronze, tables.loads)
    if tables.number and not any(found.values()):
        return tables
    rows = {
        kind: df.filter(F.col("bronze_load_timestamp").isin([F.timestamp_micros(F.lit(at)) for at in found[kind]]))
        for kind, df in bronze.items()
    }
    _refresh_silver(tables, rows)
    _refresh_gold(tables, rows)
    tables.loads = {kind: sorted([*tables.loads.get(kind, []), *found[kind]]) for kind in bronze}
    tables.commit()
    return tables
