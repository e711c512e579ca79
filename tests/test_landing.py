"""Landing validation and Bronze ingest checked against a brute-force reading
of the same lines in plain Python (csv module for quoted fields)."""

from __future__ import annotations

import csv
import datetime as dt

import duckdb

from medlake.plans import landing
from medlake.plans.landing import Landing


def _raw(data_dir):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_path, data_type FROM '{data_dir}/landing_files.parquet'").fetchall()
    lines = con.execute(f"SELECT file_path, line_no, line FROM '{data_dir}/landing_lines.parquet'").fetchall()
    by_file = {}
    for f, n, b in lines:
        by_file.setdefault(f, []).append((n, bytes(b)))
    return dict(files), {f: sorted(v) for f, v in by_file.items()}


def _valid_files(spark, data_dir):
    return {r.file_path: r.data_type for r in landing.landing_file_report(spark, data_dir).filter("valid").collect()}


def _cells(data_dir, valid):
    """Brute-force cells: (file, line_no, column, value) of valid, decodable, non-blank lines."""
    _, lines = _raw(data_dir)
    out = set()
    for f in valid:
        rows = lines.get(f, [])
        if not rows:
            continue
        header = [h.strip().lower() for h in next(csv.reader([rows[0][1].decode("utf-8")]))]
        for n, b in rows[1:]:
            try:
                s = b.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if not s.strip(" \t\r\n"):
                continue
            fields = next(csv.reader([s]))
            for i, name in enumerate(header):
                v = fields[i] if i < len(fields) else None
                out.add((f, n, name, v if v != "" else None))
    return out


def test_read_by_header_matches_csv_reader(spark, sf001):
    valid = _valid_files(spark, sf001)
    got = {tuple(r) for r in landing.landing_read_by_header(spark, sf001).collect()}
    assert got == _cells(sf001, valid)


def test_reordered_header_aligns(spark, sf001):
    cells = landing.landing_read_by_header(spark, sf001)
    reordered = cells.filter("file_path like '%reordered%' and column_name = 'desynpuf_id'").collect()
    assert reordered and all(len(r.value) == 16 for r in reordered)


def test_file_verdicts(spark, sf001):
    rep = {r.file_path.rsplit("/", 1)[1]: r for r in landing.landing_file_report(spark, sf001).collect()}
    assert "outpatient_upper_p000.CSV" not in rep and "notes_p000.txt" not in rep
    assert "_partial_p000.csv" in rep
    assert rep["inpatient_no_claim_id_p000.csv"].errors == ["missing_columns"]
    assert rep["outpatient_lower_header_p000.csv"].errors == ["missing_columns"]
    assert rep["inpatient_short_49_p000.csv"].errors == ["too_few_rows"]
    assert rep["inpatient_exact_50_p000.csv"].valid
    assert rep["prescription_bad_bytes_p000.csv"].errors == ["malformed_rows"]
    assert "empty_file" in rep["carrier_empty_p000.csv"].errors
    assert rep["prescription_tiny_p000.csv"].warnings == ["small_file"]


def test_profile_counts_every_line_of_a_large_file(spark):
    """A blank id on the last line of any file is found."""
    from medlake.plans.landing import line_profile, list_csv_files

    lines = [
        ("landing/carrier/big.csv", 1, b"DESYNPUF_ID,CLM_ID,X"),
        ("landing/carrier/big.csv", 2, b",1,"),
        ("landing/carrier/big.csv", 3, b"\xff\xfe,2,a"),  # undecodable, made up for the test
        ("landing/carrier/big.csv", 4, b"A, ,b"),
        ("landing/carrier/big.csv", 5, b"B,3"),
        ("landing/carrier/big.csv", 6, b",,"),  # the last line
        ("landing/carrier/small.csv", 1, b"DESYNPUF_ID,CLM_ID"),
        ("landing/carrier/small.csv", 2, b",1,extra"),
        ("landing/carrier/small.csv", 3, b"\t,"),
    ]
    files = spark.createDataFrame(
        [("landing/carrier/big.csv", "carrier"), ("landing/carrier/small.csv", "carrier")],
        "file_path string, data_type string",
    )
    df = spark.createDataFrame(lines, "file_path string, line_no long, line binary")
    listing = list_csv_files(files, df)
    got = {r.file_path: r for r in line_profile(listing, df).collect()}
    big, small = got["landing/carrier/big.csv"], got["landing/carrier/small.csv"]
    assert (big.row_count, big.malformed_rows) == (5, 1)
    assert big.null_counts == {"DESYNPUF_ID": 2, "CLM_ID": 2, "X": 2}
    assert big.blank_id_rows == 2
    assert small.null_counts == {"DESYNPUF_ID": 2, "CLM_ID": 1}
