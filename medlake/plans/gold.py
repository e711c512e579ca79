"""Gold layer: a star schema over Silver.

Dimensions: `dim_patient` (one row per beneficiary version), `dim_provider`,
`dim_diagnosis`, `dim_date`. Facts: `fact_claims`, `fact_prescriptions`,
and the per-patient `patient_summary`. Surrogate keys are md5 hashes of the
natural key, so they are stable across runs without a sequence generator.

Join strategy. Patients grow with the data, so fact-to-patient lookups are
merge joins on `desynpuf_id`; adaptive execution splits a hot patient's
partition (skew join). The date key is computed arithmetically
from the date instead of joined. Summaries aggregate each fact by
`desynpuf_id` first (partial aggregation), then join the small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.functions import date_key, is_blank, stable_key
from medlake.operators.sequences import as_of
from medlake.plans.silver import (
    clean_beneficiaries,
    clean_prescriptions,
    normalize_diagnoses,
    unify_claims,
)
from medlake.sources import bronze

PATIENT_COLUMNS = [
    "patient_key", "desynpuf_id", "bronze_load_timestamp", "source_file", "gender",
    "race", "age", "bene_birth_dt", "bene_death_dt", "is_deceased", "sp_state_code",
    "bene_county_cd", "bene_esrd_ind", "chronic_condition_count",
    "effective_start_date", "effective_end_date", "is_current",
]

FACT_CLAIM_COLUMNS = [
    "desynpuf_id", "clm_id", "claim_type", "clm_from_dt", "clm_thru_dt", "claim_year",
    "claim_month", "claim_duration_days", "payment_amount", "is_high_cost", "prvdr_num",
    "date_key", "patient_key", "provider_key", "patient_found",
]

FACT_RX_COLUMNS = [
    "desynpuf_id", "pde_id", "srvc_dt", "prod_srvc_id", "qty_dispensed", "days_supply",
    "total_cost", "patient_pay", "cost_per_day", "prescription_year",
    "prescription_month", "date_key", "patient_key", "patient_found",
]


# ------------------------------------------------------------------ dimensions


def dim_patient(beneficiary: DataFrame) -> DataFrame:
    """One row per beneficiary version; identical repeated rows count once."""
    versions = clean_beneficiaries(beneficiary.distinct())
    return versions.withColumn(
        "patient_key",
        stable_key("patient", "desynpuf_id", F.unix_micros("bronze_load_timestamp"), "source_file"),
    ).select(*PATIENT_COLUMNS)


def current_patients(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


def provider_rows(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Institutional claim rows with a usable provider number (non-blank, exact text)."""
    cols = ["prvdr_num", "desynpuf_id", "clm_id", "clm_pmt_amt"]
    rows = inpatient.select(*cols).unionByName(outpatient.select(*cols))
    return rows.filter(F.col("prvdr_num").isNotNull() & ~is_blank("prvdr_num"))


def dim_provider(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """One row per provider number, with the count of claim rows carrying it."""
    counts = provider_rows(inpatient, outpatient).groupBy("prvdr_num").agg(
        F.count("*").alias("claim_rows")
    )
    return counts.select(
        "prvdr_num", provider_key("prvdr_num").alias("provider_key"), "claim_rows"
    )


def provider_key(number: str) -> Column:
    """Key of a provider number, NULL where it is blank. Every number on a claim
    is in the dimension, so facts compute it instead of looking it up."""
    return F.when(F.col(number).isNotNull() & ~is_blank(number), stable_key("provider", number))


def dim_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """One row per distinct diagnosis code (exact text) with its occurrences."""
    counts = diagnoses.groupBy("diagnosis_code").agg(F.count("*").alias("occurrences"))
    return counts.select(
        "diagnosis_code", stable_key("diagnosis", "diagnosis_code").alias("diagnosis_key"),
        "occurrences",
    )


def service_dates(claims: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """All start, end and drug service dates, as one column `d`."""
    return (
        claims.select(F.col("clm_from_dt").alias("d"))
        .unionByName(claims.select(F.col("clm_thru_dt").alias("d")))
        .unionByName(prescriptions.select(F.col("srvc_dt").alias("d")))
    )


def dim_date(claims: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Every day between the earliest and latest parsed service date, inclusive."""
    return calendar(service_dates(claims, prescriptions))


def calendar(dates: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest date in column `d`.

    The bounds come from one global min/max aggregate; the calendar itself has
    one row per day (a few thousand rows), generated with `sequence`.
    """
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = ((F.dayofweek("full_date") + 5) % 7 + 1).cast("int")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


# ----------------------------------------------------------------------- facts


def _current_keys(patients: DataFrame) -> DataFrame:
    """Keys to look up by a merge join. It leaves a patient's fact rows side by side,
    and their repeated ids and keys then take far less room in the written table."""
    return current_patients(patients).select("desynpuf_id", "patient_key").hint("merge")


def fact_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Every unified claim row with patient (current version), provider and date keys."""
    pk = _current_keys(patients)
    out = (
        claims.join(pk, "desynpuf_id", "left")
        .withColumns(
            {
                "provider_key": provider_key("prvdr_num"),
                "date_key": date_key("clm_from_dt"),
                "patient_found": F.col("patient_key").isNotNull(),
            }
        )
    )
    return out.select(*FACT_CLAIM_COLUMNS)


def fact_claims_as_of(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims keyed to the patient version valid on the claim's start date.

    A version holds for start <= d < end. Versions with an empty interval never
    match; each patient's first other version is open to the past. The others follow
    on each other without gaps, so the last one started by then is looked up
    (`operators.sequences.as_of`), which spreads a patient with very many claims over tasks.
    """
    filled = patients.filter(F.col("effective_start_date") < F.col("effective_end_date"))
    order = F.struct("bronze_load_timestamp", "source_file")
    first = order == F.min(order).over(Window.partitionBy("desynpuf_id"))
    versions = filled.select(
        "desynpuf_id",
        F.struct("patient_key", "effective_start_date", "effective_end_date").alias("_version"),
        F.when(~first, F.col("effective_start_date")).alias("_since"),
    )
    dated = as_of(claims, versions, ["desynpuf_id"], "clm_from_dt", "_since", "_version")
    valid = F.when(F.col("clm_from_dt") < F.col("_version.effective_end_date"), F.col("_version"))
    out = dated.withColumn("_version", valid).withColumns(
        {
            "provider_key": provider_key("prvdr_num"),
            "date_key": date_key("clm_from_dt"),
            "patient_key": F.col("_version.patient_key"),
            "patient_found": F.col("_version").isNotNull(),
            "version_start_date": F.col("_version.effective_start_date"),
        }
    )
    return out.select(*FACT_CLAIM_COLUMNS, "version_start_date")


def fact_prescriptions(prescriptions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every cleaned drug event with patient (current version) and date keys."""
    out = prescriptions.join(_current_keys(patients), "desynpuf_id", "left").withColumns(
        {
            "date_key": date_key("srvc_dt"),
            "patient_found": F.col("patient_key").isNotNull(),
        }
    )
    return out.select(*FACT_RX_COLUMNS)


def patient_summary(
    patients: DataFrame, claims: DataFrame, prescriptions: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per current patient: claim and drug counts and costs and their total.

    Facts are aggregated per `desynpuf_id` before joining (partial aggregation
    collapses a hot patient map-side), then left-joined to the current versions.
    `keep` carries extra patient columns (e.g. demographics for reports).
    """
    c = claims.groupBy("desynpuf_id").agg(
        F.count("*").alias("claim_count"), F.sum("payment_amount").alias("claim_cost")
    )
    r = prescriptions.groupBy("desynpuf_id").agg(
        F.count("*").alias("rx_count"), F.sum("total_cost").alias("rx_cost")
    )
    cur = current_patients(patients).select("patient_key", "desynpuf_id", *keep)
    out = cur.join(c, "desynpuf_id", "left").join(r, "desynpuf_id", "left")
    out = out.select(
        "patient_key",
        "desynpuf_id",
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce("claim_cost", F.lit(0.0)).alias("claim_cost"),
        F.coalesce("rx_count", F.lit(0)).cast("long").alias("rx_count"),
        F.coalesce("rx_cost", F.lit(0.0)).alias("rx_cost"),
        *keep,
    )
    return out.withColumn("total_healthcare_cost", F.col("claim_cost") + F.col("rx_cost"))


def integrity_check(facts: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Referential integrity per relationship: rows, NULL keys, orphan keys.

    `facts` maps a relationship name to (fact, fact key column, dimension,
    dimension key column). Each fact table is read once: every row becomes one
    (relationship, key) pair per relationship it takes part in, the pairs are
    counted per distinct key (partial aggregation), and the distinct keys are
    left-joined to the dimensions' keys. Every relationship gets a row.
    """
    by_fact: dict[int, tuple[DataFrame, list]] = {}
    for name, (fact, fkey, dim, dkey) in facts.items():
        by_fact.setdefault(id(fact), (fact, []))[1].append((name, fkey, dim, dkey))
    counted, dim_keys = [], []
    for fact, rels in by_fact.values():
        pairs = fact.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("_rel"), F.col(fk).cast("string").alias("_k")) for n, fk, _, _ in rels])
            ).alias("_p")
        ).select("_p._rel", "_p._k")
        counted.append(pairs.groupBy("_rel", "_k").agg(F.count("*").alias("_n")))
        for n, _, dim, dk in rels:
            dim_keys.append(dim.select(F.lit(n).alias("_rel"), F.col(dk).cast("string").alias("_k")).distinct())
    per_key = counted[0]
    for c in counted[1:]:
        per_key = per_key.unionByName(c)
    known = dim_keys[0]
    for d in dim_keys[1:]:
        known = known.unionByName(d)
    joined = per_key.join(known.withColumn("_hit", F.lit(True)), ["_rel", "_k"], "left")
    stats = joined.groupBy("_rel").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("null_keys"),
        F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n"))).alias("orphan_keys"),
    )
    names = facts[next(iter(facts))][0].sparkSession.createDataFrame([(n,) for n in facts], "_rel string")
    out = names.join(stats, "_rel", "left").select(
        F.col("_rel").alias("relationship"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_keys", "orphan_keys")],
    )
    return out.withColumn("passed", F.col("orphan_keys") == 0)


# ---------------------------------------------------------- star from Bronze


class Star:
    """The Gold plans over one set of Bronze tables, built lazily and shared."""

    KINDS = ("beneficiary", "inpatient", "outpatient", "carrier", "prescription")

    def __init__(
        self, spark: SparkSession, tables: dict[str, DataFrame], prebuilt: dict[str, DataFrame] | None = None
    ):
        """`tables` are the Bronze tables by dataset name; `prebuilt` supplies
        already materialised parts by name (claims, prescriptions, patients,
        providers, dates, fact_claims, fact_rx), e.g. tables read back from storage."""
        self.spark = spark
        self.tables = tables
        self._cache: dict[str, DataFrame] = dict(prebuilt or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(spark, {k: bronze(spark, data_dir, k) for k in cls.KINDS})

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def frames(self):
        return {k: self.tables.get(k) for k in ("inpatient", "outpatient", "carrier")}

    @property
    def claims(self) -> DataFrame:
        """Unified claims carrying `prvdr_num` (NULL for carrier)."""
        return self._get("claims", lambda: unify_claims(self.frames, extra_columns=("prvdr_num",)))

    @property
    def prescriptions(self) -> DataFrame:
        return self._get(
            "prescriptions",
            lambda: clean_prescriptions(self.tables["prescription"]),
        )

    @property
    def patients(self) -> DataFrame:
        return self._get(
            "patients", lambda: dim_patient(self.tables["beneficiary"])
        )

    @property
    def providers(self) -> DataFrame:
        return self._get(
            "providers",
            lambda: dim_provider(self.frames["inpatient"], self.frames["outpatient"]),
        )

    @property
    def diagnoses(self) -> DataFrame:
        return self._get("diagnoses", lambda: dim_diagnosis(normalize_diagnoses(self.frames["inpatient"])))

    @property
    def dates(self) -> DataFrame:
        return self._get("dates", lambda: dim_date(self.claims, self.prescriptions))

    @property
    def fact_claims(self) -> DataFrame:
        return self._get("fact_claims", lambda: fact_claims(self.claims, self.patients))

    @property
    def fact_prescriptions(self) -> DataFrame:
        return self._get("fact_rx", lambda: fact_prescriptions(self.prescriptions, self.patients))

    @property
    def summary(self) -> DataFrame:
        return self._get(
            "summary",
            lambda: patient_summary(self.patients, self.claims, self.prescriptions),
        )


# ------------------------------------------------------ jobs over a data folder


def gold_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).patients


def gold_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).providers


def gold_dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).diagnoses


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).dates


def gold_fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).fact_claims


def gold_fact_claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star.from_dir(spark, data_dir)
    return fact_claims_as_of(s.claims, s.patients)


def gold_fact_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).fact_prescriptions


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star.from_dir(spark, data_dir).summary


def star_relationships(s: Star) -> dict:
    return {
        "fact_claims.patient_key": (s.fact_claims, "patient_key", s.patients, "patient_key"),
        "fact_claims.provider_key": (s.fact_claims, "provider_key", s.providers, "provider_key"),
        "fact_claims.date_key": (s.fact_claims, "date_key", s.dates, "date_key"),
        "fact_prescriptions.patient_key": (s.fact_prescriptions, "patient_key", s.patients, "patient_key"),
        "fact_prescriptions.date_key": (s.fact_prescriptions, "date_key", s.dates, "date_key"),
    }


def write_star(star: Star, root: str, with_summary: bool = False) -> Star:
    """Writes the star under `root` and returns a Star over the written tables.

    Dimensions are written first and the facts are built from the written
    dimensions, so each dimension is computed once rather than once per fact.
    """
    from medlake.sources.lake import write_and_read

    spark = star.spark
    dims = {"patients": star.patients, "providers": star.providers, "dates": star.dates}
    written = {name: write_and_read(spark, df, f"{root}/{name}") for name, df in dims.items()}
    on_dims = Star(spark, star.tables, prebuilt={**star._cache, **written})
    facts = {"fact_claims": on_dims.fact_claims, "fact_rx": on_dims.fact_prescriptions}
    if with_summary:
        facts["summary"] = on_dims.summary
    written.update({name: write_and_read(spark, df, f"{root}/{name}") for name, df in facts.items()})
    return Star(spark, star.tables, prebuilt={**star._cache, **written})


def failed_relationships(check: DataFrame) -> list[str]:
    """Names of relationships with orphan keys (a handful of rows)."""
    return [r["relationship"] for r in check.filter(~F.col("passed")).select("relationship").collect()]


def gold_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes Gold, then checks every fact-to-dimension relationship on the
    written tables; an orphan key fails the run."""
    from medlake.session import work_dir

    written = write_star(Star.from_dir(spark, data_dir), work_dir(spark, "gold"))
    check = integrity_check(star_relationships(written))
    failed = failed_relationships(check)
    if failed:
        raise RuntimeError(f"referential integrity failed: {', '.join(failed)}")
    return check
