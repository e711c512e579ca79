"""Physical plans: scans read only needed columns, the unpivot scans once,
the history shuffles once, and no plan evaluates Python or a cartesian product."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from medlake.plans import clinical, gold, reports, silver


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_claims_scan_is_pruned(spark, sf001):
    text = plan_text(reports.payments_by_year_and_type(spark, sf001))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert schemas and all("icd9" not in ln and "hcpcs" not in ln for ln in schemas)


def test_unpivot_scans_once(spark, sf001):
    text = plan_text(silver.normalize_diagnoses(spark.read.parquet(f"{sf001}/bronze_inpatient.parquet")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) == 1
    assert "Exchange" not in text


def test_history_collapses_copies_before_its_window(spark, sf001):
    """Two exchanges: a partial-aggregated copy count, then the key's window."""
    df = silver.clean_beneficiaries(spark.read.parquet(f"{sf001}/bronze_beneficiary.parquet"))
    text = plan_text(df)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.MULTILINE)) == 2
    assert "partial_count" in text


@pytest.mark.parametrize(
    "fn",
    [reports.claim_cost_by_state, reports.top_diagnosis_codes, clinical.inpatient_readmissions_30d,
     clinical.comorbidity_pairs, gold.gold_fact_claims_as_of, reports.patient_yearly_cost],
)
def test_no_python_or_cartesian(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filter_reaches_scan(spark, sf001):
    df = silver.clean_prescriptions(spark.read.parquet(f"{sf001}/bronze_prescription.parquet"))
    text = plan_text(df.filter("prod_srvc_id = '1'"))
    assert "PushedFilters: [IsNotNull(prod_srvc_id), EqualTo(prod_srvc_id,1)]" in text
