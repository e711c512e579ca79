"""Folding loads in one after another gives the tables of a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.plans import catalog, incremental, switch
from medlake.plans.gold import Star
from medlake.plans.silver import silver_tables
from medlake.sources import bronze
from medlake.sources.snapshots import Snapshots

CUTS = [dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)]


def contents(df: DataFrame) -> dict:
    """Rows as counted text, with money rounded, for comparison in any order."""
    cells = [
        F.round(f.name, 4).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f"`{f.name}`")
        for f in sorted(df.schema.fields, key=lambda f: f.name)
    ]
    counted = df.select(F.to_json(F.struct(*cells)).alias("row")).groupBy("row").count()
    return {r["row"]: r["count"] for r in counted.collect()}


def parts(frames: dict[str, DataFrame]) -> list[dict[str, DataFrame]]:
    at = F.col("bronze_load_timestamp")
    between = [at < CUTS[0], (at >= CUTS[0]) & (at < CUTS[1]), at >= CUTS[1]]
    return [{kind: df.filter(rows) for kind, df in frames.items()} for rows in between]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_refresh_equals_rebuild(spark, tmp_path, request, folder):
    data_dir = request.getfixturevalue(folder)
    frames = {kind: bronze(spark, data_dir, kind) for kind in Star.KINDS}
    early, middle, late = parts(frames)
    # The latest loads come before older ones, and the last call brings only known loads.
    for given in (early, late, middle, late):
        tables = incremental.refresh(spark, given, str(tmp_path))
    assert tables.number == sum(any(not df.isEmpty() for df in p.values()) for p in (early, middle, late))
    switch.publish_views(tables, f"refreshed_{folder}")
    for name, expected in catalog.gold_frames(Star(spark, frames)).items():
        assert contents(spark.table(f"refreshed_{folder}.{name}")) == contents(expected), name
    for name, expected in silver_tables(spark, data_dir).items():
        assert contents(tables.read(name)) == contents(expected), name


def test_stopped_refresh_leaves_tables_as_they_were(spark, tmp_path, tiny, monkeypatch):
    frames = {kind: bronze(spark, tiny, kind) for kind in Star.KINDS}
    early, _, late = parts(frames)
    before = contents(incremental.refresh(spark, early, str(tmp_path)).read("fact_claims"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh(spark, late, str(tmp_path))
    assert contents(Snapshots(spark, str(tmp_path)).read("fact_claims")) == before
    after = incremental.refresh(spark, late, str(tmp_path)).read("fact_claims")
    assert after.count() == sum(before.values()) + sum(late[t].count() for t in ("inpatient", "outpatient", "carrier"))


def test_loads_taken_in_are_not_found_again(spark, tmp_path):
    path = f"{tmp_path}/rows"
    spark.sql("SELECT timestamp'2010-01-01' AS bronze_load_timestamp, 1 AS n").write.parquet(path)
    found = incremental.new_loads({"carrier": spark.read.parquet(path)}, {})
    assert len(found["carrier"]) == 1
    assert incremental.new_loads({"carrier": spark.read.parquet(path)}, found) == {"carrier": []}
