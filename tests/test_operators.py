"""Operators checked against brute-force Python on small rows built here
(ties, NULLs, repeated rows and hot keys included)."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from medlake.operators.dedupe import exact_dedupe, latest_version
from medlake.operators.graph import bipartite_components
from medlake.operators.history import merge_scd2, scd2
from medlake.operators.intervals import chain_episodes, followed_within
from medlake.operators.quantiles import nearest_rank_percentiles
from medlake.operators.sequences import as_of, next_values, prior_max


def test_nearest_rank_percentiles(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("a", 1), ("b", 7), ("c", 2000), ("d", 30000)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.random() * 100, 5.0, 5.0, 7.5]))))
    rows.append(("b", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", [50, 90, 99], ["p50", "p90", "p99"]).collect()}
    for g in "abcd":
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        assert got[g].n == n
        for p, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            k = math.ceil(p * n / 100)
            assert getattr(got[g], name) == vals[k - 1], (g, p)


def test_bipartite_components(spark):
    edges = [("p1", "x"), ("p2", "x"), ("p3", "y"), ("p2", "y"), ("p4", "z"), ("p5", "w"), ("p6", "w"),
             ("p7", "v"), ("p1", "x")]
    # a chain long enough to need several rounds
    edges += [(f"q{i:02d}", f"c{i}") for i in range(12)] + [(f"q{i + 1:02d}", f"c{i}") for i in range(11)]
    df = spark.createDataFrame(edges, "prov string, pat string")
    got = {r.prov: r.component for r in bipartite_components(df, "prov", "pat").collect()}
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    by_patient = {}
    for p, q in edges:
        by_patient.setdefault(q, []).append(p)
        find(p)
    for ps in by_patient.values():
        for p in ps[1:]:
            ra, rb = find(ps[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: min(ms) for ms in groups.values() for p in ms}
    assert got == want


def test_followed_within(spark):
    rng = random.Random(5)
    stays = []
    for i in range(400):
        pid = "hot" if i % 3 == 0 else f"p{rng.randint(0, 20)}"
        start = dt.date(2009, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        stays.append((f"c{i}", pid, start, start + dt.timedelta(days=rng.randint(0, 10))))
    df = spark.createDataFrame(stays, "clm_id string, desynpuf_id string, from_dt date, thru_dt date")
    got = {r.clm_id for r in followed_within(df, df, "desynpuf_id", "clm_id", "thru_dt", "from_dt", 1, 30).collect()}
    want = {
        c for c, p, f, t in stays
        if any(p2 == p and 1 <= (f2 - t).days <= 30 for _, p2, f2, _ in stays)
    }
    assert got == want


def test_chain_episodes(spark):
    rng = random.Random(9)
    stays = []
    for i in range(300):
        pid = "hot" if i % 2 else f"p{rng.randint(0, 8)}"
        start = dt.date(2009, 1, 1) + dt.timedelta(days=rng.randint(0, 200))
        stays.append((f"c{i:03d}", pid, start, start + dt.timedelta(days=rng.randint(0, 6))))
    df = spark.createDataFrame(stays, "clm_id string, desynpuf_id string, from_dt date, thru_dt date")
    out = chain_episodes(df, "desynpuf_id", "from_dt", "thru_dt", ["from_dt", "thru_dt", "clm_id"], gap_days=1)
    got = {(r.desynpuf_id, r.clm_id): tuple(r.episode_id) for r in out.collect()}
    for pid in {s[1] for s in stays}:
        mine = sorted((s for s in stays if s[1] == pid), key=lambda s: (s[2], s[3], s[0]))
        ep, latest = None, None
        for c, _, f, t in mine:
            if latest is None or (f - latest).days > 1:
                ep = (f, t, c)
                latest = t
            else:
                latest = max(latest, t)
            assert got[(pid, c)] == ep


def test_latest_version_and_exact_dedupe(spark):
    t1 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("k1", "a", t1, dt.date(2010, 1, 1), "f1"), ("k1", "a", t1, dt.date(2010, 1, 1), "f1"),
        ("k1", "b", t2, dt.date(2011, 1, 1), "f2"), ("k2", None, t1, dt.date(2010, 1, 1), "f1"),
        ("k2", None, t1, dt.date(2010, 1, 1), "f0"), ("k3", "c", t2, dt.date(2011, 1, 1), "f2"),
        ("k3", "c", t2, dt.date(2011, 1, 1), "f3"),
    ]
    schema = "k string, v string, bronze_load_timestamp timestamp, bronze_load_date date, source_file string"
    df = spark.createDataFrame(rows, schema)
    latest = {r.k: (r.v, r.source_file) for r in latest_version(df, ["k"]).collect()}
    assert latest == {"k1": ("b", "f2"), "k2": (None, "f1"), "k3": ("c", "f3")}
    dd = sorted((r.k, r.v, r.source_file) for r in exact_dedupe(df).collect())
    assert dd == [("k1", "a", "f1"), ("k1", "b", "f2"), ("k2", None, "f0"), ("k3", "c", "f2")]


def test_merge_equals_rebuild(spark):
    rng = random.Random(1)
    rows = []
    for i in range(200):
        year = rng.choice([2009, 2010, 2011])
        ts = dt.datetime(year, 1, 15, tzinfo=dt.timezone.utc)
        key, source = f"id{rng.randint(0, 40)}", f"f{year}{rng.choice('ab')}"
        # rows of one key and file are exact copies, as deliveries guarantee
        value = str(sum(map(ord, key + source)) % 3)
        rows.append((key, value, ts, ts.date(), source))
    df = spark.createDataFrame(rows, "id string, v string, ts timestamp, d date, source_file string")
    cutoff = F.lit(dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc))
    order = ["ts", "source_file"]
    history = scd2(df.filter(F.col("ts") < cutoff), ["id"], order, "d")
    merged = merge_scd2(history, df.filter(F.col("ts") >= cutoff), ["id"], order, "d")
    full = scd2(df, ["id"], order, "d")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_sequences_match_plain_windows_with_a_hot_key(spark):
    from pyspark.sql import Window

    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 30)}", i, rng.choice([None, rng.randint(0, 1000)]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumns({
        "next_v": F.lead("v").over(w), "next_o": F.lead("o").over(w),
        "pm": F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "pmi": F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    got = next_values(df, ["k"], ["o"], ["v", "o"], parts=16)
    got = prior_max(got, ["k"], ["o"], "v", "pm", parts=16)
    got = prior_max(got, ["k"], ["o"], "v", "pmi", inclusive=True, parts=16)
    cols = ["k", "o", "v", "next_v", "next_o", "pm", "pmi"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_merge_change_versions_equals_rebuild(spark, sf001):
    from medlake.functions import BENEFICIARY_TRACKED
    from medlake.operators.history import change_versions, merge_change_versions

    bene = spark.read.parquet(f"{sf001}/bronze_beneficiary.parquet")
    order = ["bronze_load_timestamp", "source_file"]
    cutoff = F.lit(dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc))
    early = bene.filter(F.col("bronze_load_timestamp") < cutoff)
    late = bene.filter(F.col("bronze_load_timestamp") >= cutoff)
    history = change_versions(early, ["desynpuf_id"], order, BENEFICIARY_TRACKED, "bronze_load_date")
    merged = merge_change_versions(history, late, ["desynpuf_id"], order, BENEFICIARY_TRACKED, "bronze_load_date")
    full = change_versions(bene, ["desynpuf_id"], order, BENEFICIARY_TRACKED, "bronze_load_date")
    cols = full.columns
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, full.collect()))


def test_percentiles_with_a_dominant_value(spark):
    rows = [("y", 3.0)] * 5000 + [("y", float(i)) for i in range(4000)] + [("z", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", [50, 90, 99], ["p50", "p90", "p99"]).collect()}
    vals = sorted(v for g, v in rows if g == "y")
    for p, name in ((50, "p50"), (90, "p90"), (99, "p99")):
        assert getattr(got["y"], name) == vals[math.ceil(p * len(vals) / 100) - 1]
    assert (got["z"].p50, got["z"].n) == (1.0, 1)


def test_integrity_check_finds_seeded_orphans(spark):
    from medlake.plans.gold import integrity_check

    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    dates = spark.createDataFrame([(20100101,)], "d int")
    fact = spark.createDataFrame(
        [("a", 20100101), ("a", 20100101), ("zz", 20100101), (None, None), ("b", 19990101)], "k string, d int"
    )
    empty = spark.createDataFrame([], "k string")
    out = {r.relationship: r for r in integrity_check({
        "f.k": (fact, "k", dim, "k"),
        "f.d": (fact, "d", dates, "d"),
        "e.k": (empty, "k", dim, "k"),
    }).collect()}
    assert (out["f.k"].row_count, out["f.k"].null_keys, out["f.k"].orphan_keys, out["f.k"].passed) == (5, 1, 1, False)
    assert (out["f.d"].null_keys, out["f.d"].orphan_keys) == (1, 1)
    assert (out["e.k"].row_count, out["e.k"].passed) == (0, True)


def test_as_of_takes_the_last_version_with_a_hot_key(spark):
    draw = random.Random(4)
    versions = [("hot", None, "a"), ("hot", 30, "b"), ("hot", 31, "c"), ("hot", 70, "d"), ("late", 50, "e"), (None, 0, "f")]
    keys = ["hot"] * 8 + ["late", "unknown", None]
    rows = [(i, draw.choice(keys), draw.choice([None, 30, *range(100)])) for i in range(2000)]
    rows += [(i, "hot", 40) for i in range(2000, 3000)]  # very many rows of one date
    df = spark.createDataFrame(rows, "id long, k string, at int")
    known = spark.createDataFrame(versions, "k string, since int, version string")
    want = {}
    for i, key, at in rows:
        fits = [v for k, since, v in versions if None not in (k, at) and k == key and (since is None or since <= at)]
        want[i] = fits[-1] if fits else None
    got = as_of(df, known, ["k"], "at", "since", "version", parts=9)
    assert got.columns == ["id", "k", "at", "version"]
    assert {r.id: r.version for r in got.collect()} == want and got.count() == len(rows)
    assert as_of(df.limit(0), known, ["k"], "at", "since", "version").isEmpty()
    assert as_of(df, known.limit(0), ["k"], "at", "since", "version").filter("version is not null").isEmpty()
