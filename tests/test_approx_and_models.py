"""Approximate queries within their stated bounds, the sample's size and
repeatability, the network against its definition, and held-out model quality."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from medlake.plans import approx, network
from medlake.plans.reports import _claims, _prescriptions


def test_distinct_patients_within_bounds(spark, sf001):
    got = {(r.claim_year, r.claim_month): r.approx_patients
           for r in approx.approx_distinct_patients_by_month(spark, sf001).collect()}
    car = _claims(spark, sf001).filter("claim_type = 'carrier' and claim_year is not null and claim_month is not null")
    exact = {(r.claim_year, r.claim_month): r.n for r in
             car.groupBy("claim_year", "claim_month").agg(F.count_distinct("desynpuf_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_payment_quantiles_rank_bounds(spark, sf001):
    got = {r.claim_type: r for r in approx.approx_payment_quantiles(spark, sf001).collect()}
    paid = _claims(spark, sf001).filter(F.col("payment_amount").isNotNull())
    for t, r in got.items():
        vals = sorted(x.payment_amount for x in paid.filter(F.col("claim_type") == t).collect())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, sf001):
    got = {r.prod_srvc_id: r.approx_fills for r in approx.approx_top_drugs(spark, sf001).collect()}
    rx = _prescriptions(spark, sf001)
    n = rx.count()
    counts = {r.prod_srvc_id: r.c for r in rx.filter("prod_srvc_id is not null").groupBy("prod_srvc_id")
              .agg(F.count("*").alias("c")).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, a in got.items():
        assert abs(a - counts[p]) <= 0.001 * n


def test_stratified_sample(spark, sf001):
    a = approx.stratified_claim_sample(spark, sf001, seed=11)
    b = approx.stratified_claim_sample(spark, sf001, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = {r.claim_type: r.c for r in a.groupBy("claim_type").agg(F.count("*").alias("c")).collect()}
    totals = {r.claim_type: r.c for r in _claims(spark, sf001).groupBy("claim_type").agg(F.count("*").alias("c")).collect()}
    for t, n in totals.items():
        assert abs(sizes.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert a.columns == _claims(spark, sf001).columns


def test_provider_components_definition(spark, sf001):
    comp = {r.prvdr_num: (r.component_id, r.component_size)
            for r in network.provider_patient_components(spark, sf001).collect()}
    members = {}
    for p, (c, _) in comp.items():
        members.setdefault(c, []).append(p)
    for c, ps in members.items():
        assert c == min(ps)
        assert all(comp[p][1] == len(ps) for p in ps)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    from medlake.plans.approx import stratified_claim_sample

    def drawn() -> list:
        return sorted(map(str, stratified_claim_sample(spark, sf001).collect()))

    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert drawn() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
