"""Approximate and sampled reports.

- Distinct patients per month with an HLL sketch (`hll_sketch_agg`): each
  task builds a fixed-size sketch per month and the sketches are merged, so
  no id list is ever shuffled. In its small-cardinality mode the sketch keeps
  exact coupons, so small months come out exact.
- Payment median and 95th percentile with `percentile_approx` (a
  Greenwald-Khanna summary per task, rank error at most n / accuracy).
- Heavy-hitter drug products: per-product counts with map-side partial
  aggregation (each task ships one row per distinct product it saw), then a
  threshold halfway between the must-report and must-not-report shares.
- A seeded Bernoulli sample within each claim type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.plans.reports import _claims, _prescriptions
from medlake.plans.silver import read_claim_frames, unify_claims

# log2 of the HLL sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Products holding at least 1% of fills must be reported, under 0.5% must not.
HEAVY_SHARE, LIGHT_SHARE = 0.01, 0.005
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients with carrier claims per service month."""
    car = _claims(spark, data_dir).filter(
        (F.col("claim_type") == "carrier") & F.col("claim_year").isNotNull() & F.col("claim_month").isNotNull()
    )
    return car.groupBy("claim_year", "claim_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("desynpuf_id", HLL_LG_K)).alias("approx_patients")
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of claim payment per claim type."""
    paid = _claims(spark, data_dir).filter(F.col("payment_amount").isNotNull())
    q = paid.groupBy("claim_type").agg(
        F.count("*").alias("n"),
        F.percentile_approx("payment_amount", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("claim_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug products with a large share of all fills, with their fill counts."""
    rx = _prescriptions(spark, data_dir)
    total = rx.agg(F.count("*").alias("_total")).withColumn("_one", F.lit(1))
    per_product = rx.filter(F.col("prod_srvc_id").isNotNull()).groupBy("prod_srvc_id").agg(
        F.count("*").alias("approx_fills")
    )
    cut = (HEAVY_SHARE + LIGHT_SHARE) / 2
    # `total` is one row: a broadcast equi-join on a constant adds it to every product.
    heavy = per_product.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").filter(
        F.col("approx_fills") >= F.col("_total") * F.lit(cut)
    )
    return heavy.select("prod_srvc_id", "approx_fills")


def stratified_claim_sample(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """About `fraction` of unified claim rows, drawn independently within each
    claim type by its place in its file; the same seed over the same files gives
    the same sample, however they are split into tasks."""
    frames = {
        kind: frame and frame.withColumn("_draw", F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"))
        for kind, frame in read_claim_frames(spark, data_dir).items()
    }
    claims = unify_claims(frames, extra_columns=("_draw",))
    # 53 bits of the row's hash make a number from 0 to 1
    return claims.filter(F.shiftrightunsigned("_draw", 11) / F.lit(2.0**53) < fraction).drop("_draw")
