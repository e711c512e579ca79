"""A landing folder of real files reads back to the lines that were written,
whatever their names, sizes and line ends."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from medlake.plans.landing import Landing, validate_folder
from medlake.sources import folder


def _write(root: str, objects: dict[str, bytes]) -> str:
    for name, content in objects.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    return f"{root}/landing"


def test_folder_matches_tables(spark, sf001, tmp_path):
    table = f"'{sf001}/landing_lines.parquet'"
    lines = duckdb.sql(f"SELECT file_path, line FROM {table} ORDER BY file_path, line_no").fetchall()
    objects = {f: b"" for (f,) in duckdb.sql(f"SELECT file_path FROM '{sf001}/landing_files.parquet'").fetchall()}
    for path, line in lines:
        objects[path] += bytes(line) + b"\n"
    from_folder = Landing.from_folder(spark, _write(str(tmp_path), objects))
    from_tables = Landing.from_dir(spark, sf001)
    for part in ("files", "lines", "report"):
        got, want = getattr(from_folder, part), getattr(from_tables, part)
        columns = [c for c in want.columns if c != "landed_at"]
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 1 << 20])
def test_lines_across_ranges(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(folder, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(folder, "AHEAD_BYTES", 3)
    contents = [b"", b"\n", b"\r\n", b"\r", b"a", b"a\r\n\r\nb\n\n", b"\r\r\n\n\rlonger line\r\nx", b"ab\rcd\r\rend\r", b"\xff,\xc3\xa9\n"]
    objects = {f"landing/carrier/deep/_{i}.csv": c for i, c in enumerate(contents)}
    files, lines = folder.landing_from_folder(spark, _write(str(tmp_path), objects))
    want = []
    for name, content in objects.items():
        parts = re.split(b"\r\n|\r|\n", content)
        parts = parts if parts[-1] else parts[:-1]
        want += [(name, i, line) for i, line in enumerate(parts, 1)]
    assert sorted((r[0], r[1], bytes(r[2])) for r in lines.collect()) == want
    assert {tuple(r) for r in files.select("file_path", "data_type", "size_bytes").collect()} == {
        (name, "carrier", len(content)) for name, content in objects.items()
    }


def test_validation_ignores_the_kind_of_line_end(spark, tmp_path):
    header = b"DESYNPUF_ID,CLM_ID,CLM_FROM_DT,CLM_THRU_DT,ICD9_DGNS_CD_1,PRF_PHYSN_NPI_1"
    rows = [b"A%d,1,20100101,20100102,0389,5" % i for i in range(120)]
    objects = {
        f"landing/carrier/{name}.csv": end.join([header, *rows]) + last
        for name, end, last in (("_unix", b"\n", b"\n"), ("dos", b"\r\n", b""), ("mac", b"\r", b"\r"))
    }
    objects["landing/carrier/none.csv"] = b""
    got = validate_folder(spark, _write(str(tmp_path), objects), f"{tmp_path}/results")
    got = {r.file_path.rsplit("/")[-1]: r for r in got.collect()}
    assert len({(got[f].valid, tuple(got[f].errors), got[f].row_count) for f in ("_unix.csv", "dos.csv", "mac.csv")}) == 1
    assert got["dos.csv"].row_count == 120
    assert "empty_file" in got["none.csv"].errors
    status = {r.data_type: r.validation_status for r in spark.read.parquet(f"{tmp_path}/results/status").collect()}
    assert (status["carrier"], status["inpatient"]) == ("FAILED", "ERROR")
