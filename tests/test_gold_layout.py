"""How Gold facts and the beneficiary history are computed, beside their values."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from medlake.plans.gold import FACT_RX_COLUMNS, fact_prescriptions
from medlake.plans.silver import clean_beneficiaries


def test_facts_of_a_patient_lie_side_by_side(spark):
    looked_up = {"desynpuf_id", "srvc_dt", "date_key", "patient_key", "patient_found"}
    others = [c for c in FACT_RX_COLUMNS if c not in looked_up]
    events = spark.createDataFrame(
        [(f"p{i % 5}", dt.date(2010, 1, 1), *[str(i)] * len(others)) for i in range(40)],
        ", ".join(["desynpuf_id string", "srvc_dt date", *[f"{c} string" for c in others]]),
    )
    patients = spark.createDataFrame(
        [(f"p{i}", f"k{i}", True) for i in range(4)], "desynpuf_id string, patient_key string, is_current boolean"
    )
    rows = fact_prescriptions(events, patients).collect()
    assert len(rows) == 40
    assert len(list(groupby(r.desynpuf_id for r in rows))) == 5


def test_history_shuffles_delivered_columns_only(spark):
    load = dt.datetime(2010, 1, 1)
    rows = [("a", "19400101", "1", load, load.date(), "x.csv"), ("a", "19400101", "1", load, load.date(), "y.csv")]
    df = clean_beneficiaries(spark.createDataFrame(
        rows, "desynpuf_id string, bene_birth_dt string, bene_sex_ident_cd string, "
        "bronze_load_timestamp timestamp, bronze_load_date date, source_file string",
    ))
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counted = [line for line in plan if "Aggregate [" in line]
    assert counted and not any("gender" in line or "age#" in line for line in counted)
    assert df.columns[-3:] == ["effective_start_date", "effective_end_date", "is_current"]
    assert sorted((r.source_file, r.age, r.is_current) for r in df.collect()) == [("x.csv", 71, False), ("y.csv", 71, True)]
