"""Edge cases of the row-level rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medlake.functions import count_flags, decode_gender, decode_race, parse_ymd, read_int, read_number
from medlake.operators.history import scd2
from medlake.operators.unpivot import unpivot_slots
from medlake.plans.silver import (
    beneficiary_attributes,
    clean_prescriptions,
    flag_high_cost,
    standardize_claims,
)


def col(df, name):
    return [r[name] for r in df.collect()]


def test_parse_ymd(spark):
    df = spark.createDataFrame(
        [("20080229",), ("20080230",), ("",), (None,), ("BAD",), ("2008022",), ("200802291",), ("20091131",)], "s string"
    )
    got = col(df.select(parse_ymd("s").alias("d")), "d")
    assert got == [dt.date(2008, 2, 29), None, None, None, None, None, None, None]


def test_read_number_and_int(spark):
    vals = ["30.000", "30", "30.9", "", "1e2", "-1", "abc", "N/A", None, " 5", "Infinity", "1d", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    nums = col(df.select(read_number("s").alias("n")), "n")
    ints = col(df.select(read_int("s").alias("n")), "n")
    assert nums == [30.0, 30.0, 30.9, None, 100.0, -1.0, None, None, None, None, None, None, 0.5]
    assert ints == [30, 30, 30, None, 100, -1, None, None, None, None, None, None, 0]


def test_decode_and_flags(spark):
    df = spark.createDataFrame(
        [("1", "3", "1", "2", None, "1"), ("2", "4", None, None, None, None), (None, "5", "2", "2", "2", "2"),
         ("3", None, "1", "1", "1", "1")],
        "sex string, race string, sp_chf string, sp_copd string, sp_cncr string, sp_state_code string",
    )
    out = df.select(
        decode_gender("sex").alias("g"), decode_race("race").alias("r"),
        count_flags(["sp_chf", "sp_copd", "sp_cncr", "sp_absent"], df.columns).alias("n"),
    ).collect()
    assert [r.g for r in out] == ["Male", "Female", "Unknown", "Unknown"]
    assert [r.r for r in out] == ["Other", "Unknown", "Hispanic", "Unknown"]
    assert [r.n for r in out] == [1, 0, 0, 3]
    assert df.select(count_flags(["x"], []).alias("n")).first().n == 0


def test_age_and_deceased(spark):
    df = spark.createDataFrame(
        [("20010101", "20091201"), ("20010101", "BAD"), (None, None)], "bene_birth_dt string, bene_death_dt string"
    )
    a = beneficiary_attributes(df, dt.date(2002, 1, 1)).collect()
    b = beneficiary_attributes(df, dt.date(2002, 1, 2)).collect()
    assert [r.age for r in a] == [0, 0, None]
    assert [r.age for r in b] == [1, 1, None]
    assert [r.is_deceased for r in a] == [True, False, False]


def test_claim_rules(spark):
    df = spark.createDataFrame(
        [("20090101", "20090101", "10000.00"), ("20090102", "20090101", "10000.01"),
         ("20090101", None, None), ("20090101", "20090105", "-20.00")],
        "clm_from_dt string, clm_thru_dt string, clm_pmt_amt string",
    )
    out = flag_high_cost(standardize_claims(df, "inpatient")).collect()
    assert [r.claim_duration_days for r in out] == [1, 0, None, 5]
    assert [r.payment_amount for r in out] == [10000.0, 10000.01, None, -20.0]
    assert [r.is_high_cost for r in out] == [False, True, False, False]
    no_amount = flag_high_cost(standardize_claims(df.drop("clm_pmt_amt"), "carrier")).collect()
    assert {r.payment_amount for r in no_amount} == {0.0}
    assert not any(r.is_high_cost for r in no_amount)


def test_prescription_rules(spark):
    df = spark.createDataFrame(
        [("30.000", "30", "90", None), ("30.9", "0", "90", "abc"), ("1e2", "30", "-5", "1.50"),
         ("", "30", None, "")],
        "qty_dspnsd_num string, days_suply_num string, tot_rx_cst_amt string, ptnt_pay_amt string",
    ).withColumn("srvc_dt", F.lit("20100101"))
    out = clean_prescriptions(df).collect()
    assert [r.qty_dispensed for r in out] == [30, 30, 100, None]
    assert [r.patient_pay for r in out] == [0.0, None, 1.5, None]
    assert [r.cost_per_day for r in out] == [3.0, 0.0, 0.0, 0.0]


def test_unpivot_positions(spark):
    df = spark.createDataFrame(
        [("A", "0389", "", None, "V5869", " ")],
        "id string, icd9_dgns_cd_1 string, icd9_dgns_cd_10 string, icd9_dgns_cd_2 string, "
        "icd9_dgns_cd_3 string, icd9_dgns_cd_4 string",
    )
    out = unpivot_slots(df, "icd9_dgns_cd_", "code", "seq", ["id"]).collect()
    assert [(r.code, r.seq) for r in out] == [("0389", 1), ("V5869", 4), (" ", 5)]


def test_scd2_intervals(spark):
    ts = dt.datetime(2009, 1, 1, tzinfo=dt.timezone.utc)
    ts2 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("A", ts, dt.date(2009, 1, 1), "f1"), ("A", ts2, dt.date(2010, 1, 1), "f2"),
         ("B", ts, dt.date(2009, 1, 1), "f1"), ("B", ts, dt.date(2009, 1, 1), "f1r")],
        "id string, ts timestamp, d date, source_file string",
    )
    out = {(r.id, r.source_file): r for r in scd2(df, ["id"], ["ts", "source_file"], "d").collect()}
    assert out[("A", "f1")].effective_end_date == dt.date(2010, 1, 1) and not out[("A", "f1")].is_current
    assert out[("A", "f2")].effective_end_date == dt.date(9999, 12, 31) and out[("A", "f2")].is_current
    assert out[("B", "f1")].effective_end_date == out[("B", "f1")].effective_start_date
    assert out[("B", "f1r")].is_current


def test_readers_match_python_on_random_text(spark):
    """Random short strings (made up for the test) read the same way by the
    Spark expressions and by a plain Python restatement of the rules."""
    import random
    import re

    rng = random.Random(12)
    alphabet = "0123456789.eE+- a\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(600)]
    texts += [f"{rng.randint(1900, 2020)}{rng.randint(0, 13):02d}{rng.randint(0, 32):02d}" for _ in range(300)]
    number = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

    def py_number(s):
        return float(s) if number.fullmatch(s) else None

    def py_date(s):
        if not re.fullmatch(r"[0-9]{8}", s):
            return None
        try:
            return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", read_number("s").alias("n"), parse_ymd("s").alias("d")).collect()
    for r in got:
        assert r.n == py_number(r.s), r.s
        assert r.d == py_date(r.s), r.s
