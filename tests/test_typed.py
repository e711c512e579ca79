"""Column types found from all values lose nothing, and name the files that drift."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medlake.plans import typed

NINES = "9" * 38


@pytest.mark.parametrize(
    ("files", "kind", "drifting", "value"),
    [
        (["20100131", "20081201"], "date", 0, dt.date(2010, 1, 31)),
        (["20100230"], "bigint", 0, 20100230),
        (["20100131", "7"], "bigint", 1, 20100131),
        (["0389", "12"], "string", 1, "0389"),
        (["0", "-12", None], "bigint", 0, 0),
        (["-0"], "string", 0, "-0"),
        (["-0.0", "1"], "string", 1, "-0.0"),
        (["-0.5", "1"], "decimal", 1, Decimal("-0.5")),
        (["9223372036854775807"], "bigint", 0, 2**63 - 1),
        (["9223372036854775808"], "decimal", 0, Decimal(2**63)),
        ([NINES], "decimal", 0, Decimal(NINES)),
        ([NINES, "0.1"], "string", 2, NINES),
        (["+1"], "string", 0, "+1"),
        (["1e3"], "string", 0, "1e3"),
        ([" 1"], "string", 0, " 1"),
        (["1\n"], "string", 0, "1\n"),
        (["1."], "string", 0, "1."),
        ([None], "string", 0, None),
    ],
)
def test_type_of_values(spark, files, kind, drifting, value):
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(files)], "file_path string, `a b` string")
    types = typed.column_types(typed.summarize(rows, ["a b"]))
    row = types.first()
    assert (row.type_name, row.drift_files) == (kind, drifting)
    assert row.filled_values == sum(v is not None for v in files)
    assert value in [r[0] for r in typed.typed(rows.drop("file_path"), types).collect()]


def test_typed_tables_hold_every_value(spark, tiny):
    found = typed.typed_raw_tables(spark, tiny, "typed_test")
    filled = {(r.data_type, r.column_name): r.filled_values for r in found.collect()}
    for data_type in {t for t, _ in filled}:
        table = spark.table(f"typed_test.{data_type}")
        counts = table.agg(*[F.count(f"`{c}`").alias(c) for c in table.columns]).first().asDict()
        assert counts == {c: n for (t, c), n in filled.items() if t == data_type}
