"""Code lists and decodings of the claims data model.

The values below are the published layout of the synthetic Medicare claims
files: required header columns, minimum row counts, demographic codes and the
chronic-condition flag columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five landed datasets, in the order reports list them.
DATA_TYPES = ["beneficiary", "inpatient", "outpatient", "carrier", "prescription"]

# Header columns each landed file must carry, in this order (extra columns pass).
REQUIRED_COLUMNS = {
    "beneficiary": [
        "DESYNPUF_ID", "BENE_BIRTH_DT", "BENE_DEATH_DT", "BENE_SEX_IDENT_CD",
        "BENE_RACE_CD", "BENE_ESRD_IND", "SP_STATE_CODE", "BENE_COUNTY_CD",
    ],
    "inpatient": [
        "DESYNPUF_ID", "CLM_ID", "SEGMENT", "CLM_FROM_DT", "CLM_THRU_DT",
        "PRVDR_NUM", "CLM_PMT_AMT", "NCH_PRMRY_PYR_CLM_PD_AMT",
    ],
    "outpatient": [
        "DESYNPUF_ID", "CLM_ID", "SEGMENT", "CLM_FROM_DT", "CLM_THRU_DT",
        "PRVDR_NUM", "CLM_PMT_AMT",
    ],
    "carrier": [
        "DESYNPUF_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "ICD9_DGNS_CD_1",
        "PRF_PHYSN_NPI",
    ],
    "prescription": [
        "DESYNPUF_ID", "PDE_ID", "SRVC_DT", "PROD_SRVC_ID", "QTY_DSPNSD_NUM",
        "DAYS_SUPLY_NUM", "TOT_RX_CST_AMT",
    ],
}

# Fewest data rows a landed file may hold; an unknown type needs one.
MIN_ROWS = {
    "beneficiary": 100,
    "inpatient": 50,
    "outpatient": 50,
    "carrier": 100,
    "prescription": 50,
}

# Eleven chronic-condition flags of the beneficiary summary; '1' means yes.
CHRONIC_FLAGS = [
    "sp_alzhdmta", "sp_chf", "sp_chrnkidn", "sp_cncr", "sp_copd", "sp_depressn",
    "sp_diabetes", "sp_ischmcht", "sp_osteoprs", "sp_ra_oa", "sp_strketia",
]

# Beneficiary attributes whose change opens a new version in change-detecting history.
BENEFICIARY_TRACKED = [
    "bene_birth_dt", "bene_death_dt", "bene_sex_ident_cd", "bene_race_cd",
    "bene_esrd_ind", "sp_state_code", "bene_county_cd", *CHRONIC_FLAGS,
]

# Sex code: 1 Male, 2 Female.
GENDER_CODES = {"1": "Male", "2": "Female"}
# Race code: 1 White, 2 Black, 3 Other, 5 Hispanic (4 is not decoded).
RACE_CODES = {"1": "White", "2": "Black", "3": "Other", "5": "Hispanic"}


def decode(c: str | Column, mapping: dict[str, str], default: str = "Unknown") -> Column:
    """Maps exact code text to a label; anything else, NULL included, is the default."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, label) if out is None else out.when(c == code, label))
    return out.otherwise(default)


def decode_gender(c: str | Column = "bene_sex_ident_cd") -> Column:
    return decode(c, GENDER_CODES)


def decode_race(c: str | Column = "bene_race_cd") -> Column:
    return decode(c, RACE_CODES)


def count_flags(columns: list[str], present: set[str] | list[str], true_value: str = "1") -> Column:
    """How many of `columns` equal `true_value`; absent columns and NULLs add 0."""
    present = set(present)
    terms = [
        F.when(F.col(c) == true_value, 1).otherwise(0) for c in columns if c in present
    ]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
